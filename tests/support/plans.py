"""What a plan really did when it ran."""

from py4j.java_gateway import JavaObject
from pyspark import Accumulator
from pyspark.sql import DataFrame


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Compute ``rows``, and add up the rows of all its shuffles that carry ``column``."""

    def below(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        children = node.children()
        total = sum(below(children.apply(n)) for n in range(children.size()))
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan())


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """``rows``, and a counter of how many of them have been read in all passes so far."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), reads
