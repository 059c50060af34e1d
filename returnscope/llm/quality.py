"""Score document quality with an attention-based classifier over passages.

Labels apply to whole documents, but often depend on a few passages. Each document is therefore a
bag of passages, which are encoded, pooled with gated attention and scored. Training uses a bounded
sample of the labels. Scoring reads every passage of every text, without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm import arrays, attention
from returnscope.llm.attention import Bags, GatedAttention, Training
from returnscope.llm.documents import sanitized_text
from returnscope.llm.shuffles import stored_briefly

PASSAGE_WORDS = 64
WORD_LENGTHS = 16
WORD_BUCKETS = 32

# Byte classes for frequency features. The remaining bytes (control characters) form one more class.
BYTE_CLASSES = (
    *(char.encode() for char in string.ascii_lowercase + string.punctuation + " \n"),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the labelled documents and total passages collected for training.

    Documents are sampled by a hash of their id, and skipped if they would exceed the passage limit.
    """

    max_documents: int = 10_000
    max_passages: int = 100_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    training: Training = Training(),
) -> GatedAttention:
    """Train on the texts of documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels, null ids and ids with conflicting labels are excluded, and rows are deduplicated.
    With only one class, the model predicts the smoothed label mean; with no labels, it predicts 0.5.
    """
    valid_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = F.xxhash64("doc_id", F.lit(training.seed))
    sampled_labels_df = F.broadcast(
        valid_labels_df.orderBy(sample_hash).limit(limits.max_documents)
    )
    texts_df = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels_df, "doc_id")
        .distinct()
    )
    passages = arrays.apply_in_slices(
        _pack_passage_features, F.col("text"), "n_passages int, features binary"
    )
    encoded_df = texts_df.select(
        F.xxhash64(sample_hash, "text").alias("place"),
        "label",
        passages.alias("passages"),
    ).select("place", "label", "passages.*")

    with stored_briefly(encoded_df) as examples_df:
        passage_counts = (
            examples_df.select("place", "n_passages")
            .orderBy("place")
            .take(limits.max_documents)
        )
        selected_keys, passage_budget = [], limits.max_passages
        for sort_key, n_passages in passage_counts:
            if n_passages <= passage_budget:
                selected_keys.append(sort_key)
                passage_budget -= n_passages
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"place": np.array(selected_keys, np.int64)})
        )
        table = (
            examples_df.join(F.broadcast(selected_df), "place")
            .toArrow()
            .sort_by("place")
        )

    flat_features, _ = arrays.unpack_binary(
        table["features"].combine_chunks(), np.float32
    )
    n_features = encode_passages(pa.array([""])).features.shape[1]
    bags = Bags(
        flat_features.reshape(-1, n_features),
        arrays.offsets_of(table["n_passages"].to_numpy()),
    )
    return attention.fit(bags, table["label"].to_numpy(), training)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``top_passage`` (highest attention weight).

    Scores depend only on the text, so identical texts get identical scores. A null, empty or blank
    text is scored as one empty passage, and a long one on all its passages, indexed from 0.
    Existing columns with these names are overwritten, and empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts)
        probabilities, attention_weights = model.predict(bags)
        attention_order = np.lexsort(
            [-attention_weights, arrays.parent_indices(np.diff(bags.offsets))]
        )
        top_passages = attention_order[bags.offsets[:-1]] - bags.offsets[:-1]
        # Round because the last digits of a matrix product depend on the other rows in the batch.
        return pa.StructArray.from_arrays(
            [probabilities.round(10), top_passages], ["score", "top_passage"]
        )

    result = arrays.apply_in_slices(
        score_batch, sanitized_text(), "score double, top_passage bigint"
    )
    fields = {name: F.col("score")[name] for name in ("score", "top_passage")}
    return docs.withColumn("score", result).withColumns(fields)


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    scored_df = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.where(F.col("score") >= threshold).select("row.*")


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and extract features.

    Features are the square roots of the relative frequencies of byte classes, word lengths and
    hashed words; three word repetition rates; and the passage size.
    """
    data, offsets = arrays.unpack_binary(texts)
    starts, ends, word_offsets = arrays.word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bag_offsets = arrays.offsets_of(n_passages)
    text_ids = arrays.parent_indices(n_words)
    word_positions = np.arange(len(starts)) - word_offsets[text_ids]
    passage_ids = (
        bag_offsets[text_ids]
        + word_positions * n_passages[text_ids] // n_words[text_ids]
    )

    passage_offsets = np.zeros(bag_offsets[-1] + 1, np.int64)
    is_passage_start = arrays.run_start_mask(passage_ids)
    passage_offsets[passage_ids[is_passage_start]] = starts[is_passage_start]
    passage_offsets[bag_offsets] = offsets

    def compute_frequencies(
        passages: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        flat_indices = passages * n_classes + classes.astype(np.int64, copy=False)
        counts = np.bincount(
            flat_indices, minlength=bag_offsets[-1] * n_classes
        ).reshape(-1, n_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def flag_duplicates(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return pd.Index(values + arrays.mix64(group_ids.astype(np.uint64))).duplicated()

    word_hashes = arrays.hashes(arrays.tokenize_lowercase(texts)[0])
    trigram_hashes = arrays.rolling_hashes(
        np.append(np.zeros(2, np.uint64), word_hashes), 3
    )
    repeat_masks = [
        ~arrays.run_start_mask(word_hashes) & (word_positions > 0),
        flag_duplicates(word_hashes, passage_ids),
        flag_duplicates(
            np.where(
                word_positions < 2, word_positions.astype(np.uint64), trigram_hashes
            ),
            text_ids,
        ),
    ]
    histograms = [
        compute_frequencies(
            arrays.parent_indices(np.diff(passage_offsets)),
            _CLASS_OF_BYTE[data],
            len(BYTE_CLASSES) + 1,
        ),
        compute_frequencies(
            passage_ids, np.minimum(ends - starts, WORD_LENGTHS) - 1, WORD_LENGTHS
        ),
        compute_frequencies(passage_ids, word_hashes % WORD_BUCKETS, WORD_BUCKETS),
    ]
    relative_sizes = np.bincount(passage_ids, minlength=bag_offsets[-1]) / PASSAGE_WORDS
    repeat_rates = [
        compute_frequencies(passage_ids, is_repeat, 2)[:, 1]
        for is_repeat in repeat_masks
    ]
    features = np.column_stack(
        [*map(np.sqrt, histograms), *repeat_rates, relative_sizes]
    )
    return Bags(features.astype(np.float32), bag_offsets)


def _pack_passage_features(texts: pa.Array) -> pa.Array:
    features, offsets = encode_passages(texts)
    packed = arrays.pack_binary(features.ravel(), offsets * features.shape[1])
    return pa.StructArray.from_arrays(
        [np.diff(offsets), packed], ["n_passages", "features"]
    )
