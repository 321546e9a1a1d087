"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from dealsieve.llm.corpus import valid_utf8_text
from dealsieve.session import cached


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int = 2**26


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their labels, sampling in hash order so the result is independent of partitioning.

    Labels with a null ID or value are ignored, and an ID with multiple labels gets the highest. Rows are
    deduplicated. Texts that exceed the remaining byte budget are skipped.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limits.rows)
    )
    joined_df = docs.select("doc_id", valid_utf8_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    with cached(
        joined_df.select(
            xxhash64("doc_id", "text").alias("draw"), "text", "label"
        ).distinct()
    ) as examples:
        selected_keys, remaining_bytes = [], limits.text_bytes
        for sample_key, n_bytes in (
            examples.select("draw", octet_length("text"))
            .orderBy("draw")
            .take(limits.rows)
        ):
            if n_bytes <= remaining_bytes:
                selected_keys.append(sample_key)
                remaining_bytes -= n_bytes
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        sample = examples.join(broadcast(keys_df), "draw").toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
