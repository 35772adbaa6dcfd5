"""Small hand-built inputs: a golden dump, dirty records and tiny graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEMPLATE = "REVISION 0 {rev_id} {title} {ts} user 0\nCATEGORY\nIMAGE\nMAIN{links}\nTALK"

# The golden dump: (rev_id, title, ts_text, links).
GOLDEN = [
    (9, "A", "2007-01-10T08:00:00Z", ["D"]),
    (10, "A", "2007-06-01T08:00:00Z", ["B", "B", "C", "A"]),
    (21, "B", "2007-02-01T08:00:00Z", ["C", "X"]),
    (20, "B", "2007-09-01T08:00:00Z", ["A"]),
    (30, "C", "2007-12-31T23:59:59Z", ["A"]),
    (31, "C", "2008-01-01T00:00:00Z", ["A", "F"]),
    (40, "D", "2007-03-01T08:00:00Z", ["E"]),
    (50, "E", "2007-04-01T08:00:00Z", ["C", "F"]),
    (60, "F", "2007-05-01T08:00:00Z", []),
    (70, "G", "2007-05-02T08:00:00Z", ["G"]),
    (80, "H", "2008-02-01T08:00:00Z", ["A"]),
]


def render(rev_id, title, ts, links) -> str:
    return TEMPLATE.format(rev_id=rev_id, title=title, ts=ts, links="".join(" " + x for x in links))


def golden_text() -> list[str]:
    return [render(*r) for r in GOLDEN]


def records_df(spark: SparkSession, values: list[str], dump_file: str = "dump-1.txt") -> DataFrame:
    rows = [(dump_file, i * 1000, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "dump_file string, byte_offset bigint, value string")


def golden_records(spark: SparkSession) -> DataFrame:
    return records_df(spark, golden_text())


def edges_df(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "src string, dst string")


def as_map(df: DataFrame, key: str = "title", value: str = "rank") -> dict:
    return {r[key]: r[value] for r in df.collect()}


def joined_rows(df) -> int:
    """Rows that all joins of a collected DataFrame gave out."""

    def below(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return below(node.plan())
        rows = node.metrics().apply("numOutputRows").value() if name.endswith("JoinExec") else 0
        return rows + sum(below(node.children().apply(k)) for k in range(node.children().size()))

    return below(df._jdf.queryExecution().executedPlan())
