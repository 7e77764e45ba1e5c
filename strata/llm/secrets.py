"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a run of 20 or more key characters with a digit in it, or whatever
is assigned to a name that speaks of a secret, up to the next space or quote. A
forest trained on labelled findings then tells keys and passwords from checksums,
file names, identifiers, plain words and the like by the candidate's length, its
character transitions, how much of it a dictionary covers, the path it stands in
and its neighbouring words. So a password that is a plain word counts as harmless.

Everything runs as DataFrame expressions and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEIGHBOUR_CHARACTERS = 40
MASK = "[secret]"

# Words of code, paths and prose that readable candidates are made of.
DICTIONARY = (
    "account", "admin", "archive", "asset", "backup", "build", "cache", "class", "client", "cluster", "config", "content",
    "data", "default", "deploy", "document", "download", "example", "export", "file", "final", "folder", "group", "image",
    "import", "index", "item", "library", "local", "model", "module", "name", "number", "object", "order", "package", "page",
    "private", "product", "project", "public", "release", "report", "request", "sample", "server", "service", "session",
    "source", "static", "storage", "system", "table", "target", "test", "update", "user", "value", "version", "with",
)
SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "auth", "bearer", "credential", "key")
# What stands after "password:" and the like without being one.
PLAIN_VALUES = (
    "the", "a", "an", "it", "you", "they", "this", "your", "none", "None", "null", "true", "false", "required", "optional", "string",
    "str", "changed", "forgotten", "patience", "Remember", "Please", "hidden", "never", "always", "important", "practice", "people",
    "something", "understanding", "os.environ", "config.password", "settings.token", "getpass()", "self.token", "${TOKEN}", "<password>",
    "********", "xxxx", "...", "1", "0", "10", "id", "Basic", "Bearer", "enabled", "missing", "invalid", "expired",
)
HARMLESS_WORDS = ("commit", "sha1", "sha256", "md5", "checksum", "digest", "revision", "etag", "build", "uuid", "order", "version")

MEASURES = ("length", "digits", "symbols", "distinct", "case_changes", "digit_changes", "syllables", "covered", "in_path",
            "assigned", "quoted", "secret_word", "harmless_word")


def _any_of(words: tuple[str, ...]) -> str:
    return "(?i:" + "|".join(words) + ")"


# A name that speaks of a secret, such as token, API_KEY or secret_key_id.
SECRET_NAME = _any_of(SECRET_WORDS) + r"(?:s|[_-][\w-]{0,30})?"
# A value assigned to such a name. It ends before a space, a quote, closing punctuation and the next NAME= of a URL.
ASSIGNED = (r"(?<=[\s:=\"'`])(?<=[:=]\s{0,4}[\"'`]?)(?<=" + SECRET_NAME + r"\W{0,6})(?![:=>]|//)"
            r"(?:[^\s\"'`.,;:!?&()<>\[\]{}]|[.,;:!?&()<>\[\]{}](?!\s|\z|[\w.-]*+=[^=\s\"'`]))++")
# "=" belongs to a long run only as padding at its end, so that the name in NAME=KEY stays outside.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
CANDIDATE = ASSIGNED + "|" + LONG_RUN


def with_measures(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of ``candidate``, ``before`` and ``after`` (the text on either side)."""
    text, before, after = F.col("candidate"), F.col("before"), F.col("after")
    share = lambda n: n / F.length(text)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    near = F.concat_ws(" ", before, after)
    measures = {
        "length": F.length(text).cast("double"),
        "digits": share(count("[0-9]")),
        "symbols": share(count("[^A-Za-z0-9]")),
        "distinct": F.size(F.array_distinct(F.split(text, ""))).cast("double"),
        "case_changes": share(count("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")),
        "digit_changes": share(count("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")),
        "syllables": share(count("(?i)[b-df-hj-np-tv-z][aeiouy]")),
        "covered": share(F.length(text) - F.length(F.regexp_replace(text, _any_of(DICTIONARY), ""))),
        "in_path": flag(before.rlike(r"[/\\.]$") | after.rlike(r"^[/\\.][A-Za-z0-9]") | text.rlike("/.*/")),
        "assigned": flag(before.rlike("[=:]\\s*[\"']?$")),
        "quoted": flag(before.rlike("[\"'`]$")),
        "secret_word": flag(before.rlike(SECRET_NAME + r"\W{0,6}$")),
        "harmless_word": flag(near.rlike(r"\b" + _any_of(HARMLESS_WORDS) + r"\b")),
    }
    return findings.select("*", *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in measures.items()])


def cut_candidates(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per candidate of every text: the other columns, ``place`` (from 0), ``candidate``, ``before`` and ``after``."""
    others = [F.col(c) for c in texts.columns if c != text_col]
    # The text is split ahead of the rows' multiplication, once for all of its candidates.
    split = texts.where(F.col(text_col).rlike(CANDIDATE)).select(
        *others, F.split(text_col, CANDIDATE).alias("sides"), F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)).alias("found")
    )
    end = lambda column, i: F.right(F.get(F.col(column), F.col("place") + i), F.lit(NEIGHBOUR_CHARACTERS))
    # What stands before reaches back over the last candidate, which may be this one's name.
    before = F.concat_ws("", end("sides", -1), end("found", -1), end("sides", 0))
    return split.select("*", F.posexplode("found").alias("place", "candidate")).select(
        *others, "place", "candidate", F.right(before, F.lit(NEIGHBOUR_CHARACTERS)).alias("before"),
        F.left(F.get("sides", F.col("place") + 1), F.lit(NEIGHBOUR_CHARACTERS)).alias("after"),
    )


def example_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Labelled findings to start from: invented keys in the places where keys stand, and invented harmless look-alikes.

    Every value is derived from a row number, and cut out of its text as
    ``find_secrets`` does. Replace or extend them with reviewed findings of your
    own: ``candidate``, ``before``, ``after``, ``label``.
    """
    number = F.col("id").cast("string")
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.hash("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))
    sha1, md5 = F.sha1(number.cast("binary")), F.md5(number.cast("binary"))
    padded = F.base64(F.unhex(F.sha2(number.cast("binary"), 256)))
    mixed = F.regexp_replace(padded, "[+/=]", "")
    form = F.pmod(F.hash("id", F.lit(11)), F.lit(8))
    # Hundreds of characters, as in private keys and the payloads of signed tokens.
    long_key = F.array_join(F.transform(F.sequence(F.lit(1), F.pmod("id", F.lit(40)) + 5), lambda i: F.substring(
        F.base64(F.unhex(F.sha2(F.concat_ws("-", number, i.cast("string")).cast("binary"), 256))), 1, 42)), "")
    key = F.when(form == 0, mixed).when(form == 1, F.substring(mixed, 1, 24)).when(form == 2, F.upper(F.substring(mixed, 1, 20)))
    key = key.when(form == 3, padded).when(form == 4, F.upper(sha1)).when(form == 5, long_key)
    key = key.when(form == 6, F.regexp_replace(F.concat(mixed, mixed), "[0-9]", "")).otherwise(sha1)
    # Passwords of 6 to 19 characters: letters and digits, letters alone, lower case alone, or with symbols.
    length = F.pmod(F.hash("id", F.lit(16)), F.lit(14)) + 6
    letters = F.regexp_replace(F.concat(mixed, F.reverse(mixed)), "[0-9]", "")
    password = F.element_at(F.array(
        F.substring(mixed, F.lit(1), length), F.substring(sha1, F.lit(1), length), F.substring(letters, F.lit(1), length),
        F.lower(F.substring(letters, F.lit(1), length)), F.concat(F.substring(mixed, F.lit(1), length - 2), pick(("!", "#", "$", "%", "@"), 17), F.lit("7")),
        F.concat(F.initcap(pick(DICTIONARY, 18)), F.pmod("id", F.lit(9000)).cast("string"), pick(("!", "#", "", "$"), 19)),
    ), (F.pmod(F.hash("id", F.lit(20)), F.lit(6)) + 1).cast("int"))
    name = F.concat_ws("_", pick(DICTIONARY, 1), pick(DICTIONARY, 2), pick(DICTIONARY, 3), F.lit("2024"), F.pmod("id", F.lit(90)))
    secret = F.concat(pick(("with ", "and the ", "", "set ", "export APP_", "/page?"), 4), pick(SECRET_WORDS, 5),
                      pick((" = \"", "=", ": ", " = '", "=\"", "="), 6))
    shown = F.when(F.col("id") % 7 == 0, F.upper(secret)).otherwise(secret)
    prose = F.concat(pick(DICTIONARY, 12), F.lit(" "), pick(("of ", "and ", "with ", "", "is ", "\n"), 13))
    harmless = F.concat(pick(("in ", "", "/page?"), 14), pick(HARMLESS_WORDS, 7), pick((" ", ": ", "=", " \""), 8))
    kind = F.pmod("id", F.lit(15))
    is_key = (kind < 6) | kind.between(10, 12)
    value = F.when(kind < 6, key).when(is_key, password).when(kind > 12, pick(PLAIN_VALUES + DICTIONARY, 21)).when(kind == 6, name).when(kind == 7, md5).otherwise(sha1)
    before = F.when((kind < 4) | (kind >= 10), shown).when(is_key, prose).when(kind == 6, pick((" see ", "name = \"", "open ", "name=", "token for "), 9))
    before = before.when(kind == 7, F.lit("/files/static/")).otherwise(harmless)
    after = F.when((kind < 4) | (kind >= 10), pick(("\" and", " then", "'", "\"!!", "&page=2", "\n"), 10)).when(kind == 7, F.lit("/page.html"))
    after = after.otherwise(pick((" in", " and the", "\n", ". "), 15))
    texts = spark.range(rows).select(F.concat(before, value, after).alias("text"), is_key.cast("double").alias("label"))
    return cut_candidates(texts).select("candidate", "before", "after", "label")


def fit_secret_forest(findings: DataFrame, seed: int = 0) -> PipelineModel:
    """A random forest fitted on labelled findings; rows without candidate or label are ignored."""
    rows = with_measures(findings.dropna(subset=["candidate", "label"]))
    forest = RandomForestClassifier(numTrees=24, maxDepth=7, seed=seed, featuresCol="measures", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=list(MEASURES), outputCol="measures"), forest]).fit(rows)


def _key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are null or repeat; rows with equal id and text have the same secrets."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def find_secrets(
    docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Every candidate of every whole text with its chance of being a secret.

    Returns the id column, ``row_key``, ``place`` (number of the candidate in
    its text, from 0), ``candidate``, ``score`` and ``is_secret``. Null and empty
    texts have no candidates; rows that repeat each other report the same ones;
    ids may be null. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col), _key(id_col, text_col).alias("row_key"), F.col(text_col).alias("whole_text"))
    found = cut_candidates(texts, "whole_text")
    score = vector_to_array("probability")[1]
    scored = forest.transform(with_measures(found)).withColumn("score", score)
    return scored.select(id_col, "row_key", "place", "candidate", "score", (F.col("score") >= threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a mark; all rows and columns stay.

    A long key is replaced wherever its text repeats it, a short password only
    where it is a candidate, as its letters may be part of other words.
    """
    secrets = find_secrets(docs, forest, id_col, text_col).where("is_secret")
    # Distinct secrets of one text, gathered from one row of each text.
    per_text = secrets.groupBy("row_key").agg(F.collect_set("candidate").alias("secrets"))
    rows = docs.select(F.struct("*").alias("doc"), _key(id_col, text_col).alias("doc_key"))
    joined = rows.join(per_text, F.col("doc_key").eqNullSafe(F.col("row_key")), "left")
    text = F.col(f"doc.`{text_col}`")
    some = F.col("secrets").isNotNull()
    split = joined.select("doc", "secrets", F.when(some, F.split(text, CANDIDATE)).alias("sides"),
                          F.when(some, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("found"))
    shown = F.transform("found", lambda c: F.when(F.array_contains("secrets", c), MASK).otherwise(c))
    pieces = F.zip_with("sides", shown, lambda side, candidate: F.concat(side, F.coalesce(candidate, F.lit(""))))
    long_keys = F.filter("secrets", lambda secret: secret.rlike(f"^(?:{LONG_RUN})$"))
    masked = F.aggregate(long_keys, F.array_join(pieces, ""), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    masked = F.when(some, masked).otherwise(text)
    return split.select(*[(masked if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
