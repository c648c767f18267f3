"""Streaming job that generates recommendations for incoming requests."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.recommenders.hybrid import DEFAULT_WEIGHTS, HybridModel, Weights
from tillhouse.recommenders.requests import TOP_N
from tillhouse.sources.tables import BatchTable
from tillhouse.streaming.job import StreamJob


class Recommendations(StreamJob):
    """Appends the top-N recommendations for each request using a pretrained hybrid model."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: HybridModel,
        weights: Weights = DEFAULT_WEIGHTS,
        count: int = TOP_N,
    ) -> None:
        super().__init__(spark, base_path)
        self.model = model
        self.weights = weights
        self.count = count
        self.answers = BatchTable(
            spark,
            f"{base_path}/answers",
            "request_id bigint, rank int, item string, score double",
        )

    def result(self) -> DataFrame:
        return self.answers.read()

    def _prepare(self, requests_df: DataFrame) -> DataFrame:
        return requests_df

    def _apply(self, requests_df: DataFrame, batch_id: int) -> None:
        self.answers.write_batch(
            self.model.recommend(requests_df, self.weights, self.count), batch_id
        )
