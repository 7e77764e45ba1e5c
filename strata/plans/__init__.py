"""The health-indicator domain: cleaning rules, gold panels, stage functions, analyses and audits."""
