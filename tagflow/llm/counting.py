"""Count hashed features across a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.words import segment_ids, split_batches

# Maps a batch of texts to a flat array of feature buckets and each text's offsets into that array.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_features(
    texts: DataFrame, extractor: FeatureExtractor, n_buckets: int, weight: Column
) -> DataFrame:
    """Count occurrences of each ``bucket`` in all rows (``n_all``) and in marked rows (``n_marked``).

    Each occurrence is weighted by its row's integer ``weight``. Tasks pre-aggregate into two fixed-size
    arrays, so even a frequent feature shuffles only one row per task.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_all = np.zeros(n_buckets, np.int64)
        n_marked = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            buckets, bounds = extractor(batch["text"])
            rows = batch.select(["marked", "weight"]).take(segment_ids(bounds))
            is_marked, weights = (
                column.to_numpy(zero_copy_only=False) for column in rows.columns
            )
            np.add.at(n_all, buckets, weights)
            np.add.at(n_marked, buckets[is_marked], weights[is_marked])
        nonzero = np.flatnonzero(n_all)
        yield pa.record_batch(
            {"bucket": nonzero, "n_all": n_all[nonzero], "n_marked": n_marked[nonzero]}
        )

    weighted_texts = texts.select("text", "marked", weight.cast("long").alias("weight"))
    partial_counts = weighted_texts.mapInArrow(
        count_partition, "bucket long, n_all long, n_marked long"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_marked").alias("n_marked")
    )
