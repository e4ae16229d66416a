"""Pieces of the expected-result SQL shared by several jobs (DuckDB dialect)."""

from churnlab.spec import CHURN

NUMERIC = CHURN.numeric
CATEGORICAL = CHURN.categorical


def present_sql(c: str, qualifier: str = "") -> str:
    """A numeric feature as a double, NaN as null."""
    q = f"{qualifier}{c}"
    if c in CHURN.doubles:
        return f"CASE WHEN isnan({q}) THEN NULL ELSE {q} END"
    return f"CAST({q} AS DOUBLE)"


def missing_sql(c: str) -> str:
    if c in CHURN.doubles:
        return f"({c} IS NULL OR isnan({c}))"
    return f"{c} IS NULL"


def round4_sql(x: str) -> str:
    return f"floor(({x}) * 10000 + 0.5) / 10000"


def failing_list_sql(names) -> str:
    items = ", ".join(f"CASE WHEN {missing_sql(n)} THEN '{n}' END" for n in names)
    return f"CAST(list_filter([{items}], lambda x: x IS NOT NULL) AS VARCHAR[])"


def numeric_long_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {present_sql(c)} AS value FROM {source}" for c in NUMERIC
    )


def categorical_long_sql(source: str, name: str = "feature") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS {name}, {c} AS value FROM {source}" for c in CATEGORICAL
    )


LABELLED = "(SELECT * FROM churn_rows WHERE churn IS NOT NULL)"

# impute_table as a reusable relation: the gap-free labelled table.
IMPUTED = f"""(
WITH k AS {LABELLED},
med AS (SELECT {", ".join(f"median({present_sql(c)}) AS {c}" for c in NUMERIC)} FROM k)
SELECT k.record_id, k.customer_id,
       {", ".join(f"coalesce({present_sql(c, 'k.')}, med.{c}) AS {c}" for c in NUMERIC)},
       {", ".join(f"coalesce(k.{c}, (SELECT {c} FROM k WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}" for c in CATEGORICAL)},
       k.churn
FROM k, med
)"""
