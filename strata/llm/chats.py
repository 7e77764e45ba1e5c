"""Chat training examples from many-party dialogues, one for each participant.

For every participant the dialogue is told from that speaker's side: what they
say becomes the assistant's part and is trained on; everybody else is a user
known by name. System turns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
PART_TURNS = 4096  # turns of one example; longer dialogues continue in the next, which repeats what it needs of the earlier ones
_GRID = 256  # long dialogues are cut at some of this many even steps
_START, _END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One training example per conversation, part and participant.

    Returns ``conversation``, ``part``, ``participant``, ``messages`` (array of
    ``role``, ``name``, ``content``), ``text`` (the dialogue in chat markup) and
    ``trained`` (array of ``start``, ``length``: the character ranges of ``text``
    that hold the participant's own words and the mark that ends them). A
    participant is any speaker but the system one.

    A dialogue is one part, however its turns are numbered. Only one of more than
    ``PART_TURNS`` turns continues in further parts of about equal length, each of
    which begins with the dialogue's opening system turns and the last words spoken
    in the part before; these are not trained on again.

    Turns are ordered by number, then speaker and text; those without a number come
    last. A null speaker is a user without name and takes no perspective; a null text
    is an empty one. Rows without conversation can't be told apart and each stand
    alone. Repeated rows are repeated turns. A conversation of system turns alone,
    and an empty table, give no examples. Text that looks like markup gets a space
    within it in ``text``, so that it can't begin or end a turn.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("content"),
    )
    alone = F.when(F.col("conversation").isNull(), F.xxhash64("turn", "speaker", "content"))
    rows = rows.withColumn("alone", alone)
    cuts = F.percentile_approx("turn", [i / _GRID for i in range(1, _GRID)])
    long = rows.groupBy(F.col("conversation").alias("long_one")).agg(F.count("*").alias("n"), cuts.alias("cuts"))
    long = long.where((F.col("n") > PART_TURNS) & F.col("long_one").isNotNull())
    rows = rows.join(long, F.col("conversation") == F.col("long_one"), "left")
    steps = F.when(F.col("turn").isNull(), _GRID - 1).otherwise(F.size(F.filter("cuts", lambda cut: cut <= F.col("turn"))))
    part = F.floor(steps * F.least(F.ceil(F.col("n") / PART_TURNS), F.lit(_GRID)) / _GRID)
    rows = rows.select("conversation", "alone", F.coalesce(F.when(F.col("cuts").isNotNull(), part), F.lit(0)).alias("part"), "turn", "speaker", "content")
    key = ["conversation", "alone"]
    speakers = rows.where(F.col("speaker") != SYSTEM).select(*[F.col(c).alias(f"its_{c}") for c in key],
                                                            F.col("speaker").alias("participant")).distinct()
    parts = rows.groupBy(*key, "part").agg(F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", "content"))).alias("turns"))

    spoken = lambda t: ~t["speaker"].eqNullSafe(F.lit(SYSTEM))
    first_spoken = F.array_position(F.transform("turns", spoken), True)
    opening = F.when(first_spoken == 0, F.col("turns")).otherwise(F.slice("turns", 1, (first_spoken - 1).cast("int")))
    ends = parts.select(*[F.col(c).alias(f"head_{c}") for c in [*key, "part"]], opening.alias("opening"),
                        F.slice(F.filter("turns", spoken), -1, 1).alias("last"))
    in_order = Window.partitionBy(*[f"head_{c}" for c in key]).orderBy("head_part")
    head = F.concat(F.first("opening").over(in_order), F.lag("last").over(in_order))
    heads = ends.select(*[f"head_{c}" for c in [*key, "part"]], head.alias("repeated")).where("repeated is not null")
    parts = parts.join(heads, [F.col(c).eqNullSafe(F.col(f"head_{c}")) for c in [*key, "part"]], "left")
    repeated = F.coalesce("repeated", F.slice("turns", 1, 0))
    parts = parts.select(*key, "part", F.concat(repeated, "turns").alias("turns"), F.size(repeated).alias("n_repeated"))
    told = parts.join(speakers, [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in key])

    own = lambda t: F.coalesce(t["speaker"] == F.col("participant"), F.lit(False))
    role = lambda t: F.when(own(t), "assistant").when(t["speaker"] == SYSTEM, SYSTEM).otherwise("user")
    name = lambda t: F.when(role(t) == "user", t["speaker"])
    messages = F.transform("turns", lambda t: F.struct(role(t).alias("role"), name(t).alias("name"), t["content"].alias("content")))
    plain = lambda words: F.replace(words, F.lit("<|"), F.lit("< |"))
    named = lambda m: F.coalesce(F.concat(F.lit(" name="), F.regexp_replace(plain(m["name"]), r"\s+", " ")), F.lit(""))
    head = lambda m: F.concat(F.lit(_START), m["role"], named(m), F.lit("\n"))
    tail = f"{_END}\n"
    told = told.withColumn("messages", messages)
    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), plain(m["content"]), F.lit(tail))), "")
    # Running length of the markup, and the ranges of the assistant's words in it.
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def extend(state, m):
        start, size = state["at"] + F.length(head(m)), F.length(plain(m["content"])) + len(_END)
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        spans = F.when((m["role"] == "assistant") & (state["n"] >= F.col("n_repeated")), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["n"] + 1).alias("n"), (start + size + len(tail) - len(_END)).alias("at"), spans.alias("spans"))

    trained = F.aggregate("messages", nothing, extend)["spans"]
    return told.select("conversation", "part", "participant", "messages", text.alias("text"), trained.alias("trained"))
