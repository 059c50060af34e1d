"""Find and remove near-duplicate passages, both within a document and across documents.

Compact windows group all runs of a text by their min-hashes, and an interval join across several
hash functions yields the windows over which a whole LSH band is constant. A single min-hash is just
one shingle, which any large corpus repeats by chance, whereas band collisions are rare. Each window
is matched only with the first document that has its signature, so a passage in a million documents
produces a million candidates rather than a trillion. Every candidate is then verified on the text.

That first document may contain only part of a passage that later documents share in full. A second
pass therefore takes the runs that collide in every band but are still unmatched, and matches them
exactly on a hash of all their words.

A third pass compares the remaining unmatched runs with the other earlier documents that have their
signatures. Only documents containing one of a run's rarest shingles can match it, so a common line
does not cause an all-pairs comparison. Sources are tried in growing blocks until the run is matched
or none is left. Highly repetitive text has no rare shingles, so there the lookup key combines a
shingle with the run's frequent shingle, which every match must also contain.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm import arrays
from returnscope.llm.compact_windows import (
    MIN_FREQUENT_SHINGLE_COUNT,
    Windows,
    compact_windows,
    intersect,
    find_frequent_shingle_runs,
    max_missing_shingles,
    find_similar_spans_batch,
    select_probe_positions,
)
from returnscope.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    sanitized_text,
    join_results,
)
from returnscope.llm.shuffles import (
    bucketed_briefly,
    repartition_by_bucket,
    join_totals,
    stored,
    stored_briefly,
    hash_join_settings,
)
from returnscope.llm.sieve import recurring, estimate_shard_count

# Texts are stored in segments of this many words, so that Spark can slice out a candidate's excerpt.
SEGMENT_WORDS = 32

# A shingle is first probed against about this many of its occurrences. The block then grows by the
# given factor each round until it includes all of them.
FIRST_BLOCK, BLOCK_GROWTH = 8, 32

# Signature kinds: a shingle alone, a shingle combined with a nearby frequent shingle, or a frequent
# shingle that dominates a run.
_ALONE, _NEAR_REFRAIN, _ALL_REFRAIN = range(3)

_WINDOW_SCHEMA = "signature long, doc_id long, anchor int, first int, last int"
_POSITION_SCHEMA = "signature long, doc_id long, anchor int, kind byte"
_PASSAGE_SCHEMA = (
    "start long, end long, source_id long, source_start long, similarity double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and MinHash LSH parameters for passage matching.

    Two runs of ``min_words`` words match if the Jaccard similarity of their shingles is at least
    ``similarity``. A run with similarity ``s`` shares a signature with its source with probability
    ``1 - (1 - s ** band_hashes) ** n_bands``: 100% for an exact duplicate and 95% at 0.8. In a
    longer passage, that probability applies to each of its runs.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_bands: int = 3
    band_hashes: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a run of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per verified passage, with its document ``key``, ``start`` and ``end``.

    ``source_id`` and ``source_start`` locate an occurrence under a smaller id, or at least
    ``min_words`` words earlier under the same id. ``similarity`` is the minimum over the passage's
    runs. Outside these passages, two runs of ``min_words`` words are equal only if they overlap.
    Positions are zero-based word offsets, ends are exclusive, and ASCII case is ignored. Null texts,
    texts shorter than ``min_words`` and rows with a null id are skipped. Duplicate rows count once.
    """
    keyed_docs = docs.where(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"),
        F.col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
    )
    with hash_join_settings(docs.sparkSession):
        return _run_matching_passes(keyed_docs, matching)


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages that ``find_repeated_passages`` reports from ``text``, keeping all rows.

    The first occurrence of each passage is retained. ``passages`` lists the removed passages and
    ``n_removed_words`` counts their words; both overwrite existing columns of the same name. Each
    word is removed with its trailing whitespace. All other text, including nulls, is unchanged, and
    empty input gives empty output.
    """
    matches = find_repeated_passages(docs, matching)
    passage_list = F.sort_array(F.collect_set(F.struct(*matches.drop("key").columns)))
    annotated = join_results(
        docs, matches.groupBy("key").agg(passage_list.alias("passages")), "passages"
    )

    @F.arrow_udf("text string, n_words long")
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        results = map(
            _remove_passages_from_text, texts.to_pylist(), passages.to_pylist()
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_words": pa.int64()})
        )

    affected_text = F.when(F.size("passages") > 0, sanitized_text().cast("binary"))
    result = F.col("n_removed_words")
    return annotated.withColumn(
        "n_removed_words", remove_passages(affected_text, "passages")
    ).withColumns(
        {
            "text": F.coalesce(result["text"], "text"),
            "n_removed_words": result["n_words"],
        }
    )


def _run_matching_passes(keyed_docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Run the LSH band, exact-match and other-source passes, materializing their results."""
    n_shards = estimate_shard_count(keyed_docs)
    with ExitStack() as stack:
        with (
            _find_shared_windows(
                keyed_docs.drop("key"), _compute_band_signatures, matching, n_shards
            ) as shared,
            bucketed_briefly(
                _select_candidate_texts(keyed_docs, shared), "doc_id"
            ) as texts,
        ):
            matches = _add_exact_matches(
                _verified(shared, texts, matching), texts, matching, n_shards
            )
            regions = _collect_shared_regions(
                _find_unresolved_windows(shared, texts, matches, matching)
            )
            candidate_texts = texts.drop("shared").join(regions, "doc_id")
            candidate_texts = stack.enter_context(
                bucketed_briefly(candidate_texts, "doc_id")
            )
        return _match_other_sources(matches, candidate_texts, matching, n_shards)


def _collect_shared_regions(windows: DataFrame) -> DataFrame:
    """Collect each document's ranges of run starts into ``shared``, a list bounded by its length."""
    start_range = F.struct(
        F.col("first").alias("start"), (F.col("last") + 1).alias("end")
    )
    return stored(
        windows.groupBy("doc_id").agg(F.collect_list(start_range).alias("shared"))
    )


def _select_candidate_texts(keyed_docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Select the texts that have ``shared`` windows and split them into segments.

    Other texts are not shuffled as long as the candidate ids are few enough to broadcast.
    """
    regions = _collect_shared_regions(shared)
    candidates = repartition_by_bucket(
        keyed_docs.join(stored(regions.select("doc_id")), "doc_id", "semi"), "doc_id"
    )
    segments = F.regexp_extract_all(
        "text",
        F.lit(f"(?:{WORD_PATTERN}+{WHITESPACE_PATTERN}*+){{1,{SEGMENT_WORDS}}}+"),
        0,
    )
    deduplicated = candidates.join(regions, "doc_id").dropDuplicates(["doc_id", "key"])
    return deduplicated.withColumn("segments", segments).drop("text")


def _add_exact_matches(
    near_matches: DataFrame, texts: DataFrame, matching: MatchConfig, n_shards: int
) -> DataFrame:
    """Return ``near_matches`` plus the exact duplicates among the runs they do not cover."""
    covered_starts = F.struct(
        "start", (F.col("end") - matching.min_words + 1).alias("end")
    )
    annotated = _with_passages(
        texts, near_matches, F.collect_list(covered_starts).alias("explained")
    ).select(
        "doc_id", F.array_join("segments", "").alias("text"), "shared", "explained"
    )
    with _find_shared_windows(
        annotated, _compute_exact_run_signatures, matching, n_shards
    ) as exact_windows:
        return (
            near_matches
            if exact_windows.isEmpty()
            else near_matches.union(_verified(exact_windows, texts, matching))
        )


def _with_passages(texts: DataFrame, passages: DataFrame, listed: Column) -> DataFrame:
    """Left-join ``texts`` to the aggregate ``listed`` of their ``passages``.

    Including ``doc_id`` in the join key avoids shuffling the bucketed texts.
    """
    by_text = passages.groupBy(
        F.col("key.doc_id").cast("bigint").alias("doc_id"), "key"
    )
    return texts.join(by_text.agg(listed), ["doc_id", "key"], "left")


@contextmanager
def _find_shared_windows(
    docs: DataFrame, sign: Callable, matching: MatchConfig, n_shards: int
) -> Iterator[DataFrame]:
    """Yield the windows whose signature is shared by non-overlapping runs.

    ``source_id`` is the first document with the signature, and ``shift`` is the offset from a
    position in the document to the matching position in that source. ``signature`` is null when a
    window and its source are its only occurrences.
    """

    def is_self_repeating(windows: np.ndarray) -> np.ndarray:
        return windows["last"] - windows["first"] >= matching.min_words

    maxima = {
        "latest": lambda windows: windows["doc_id"],
        "highest": lambda windows: windows["last"],
        "minus_lowest": lambda windows: -windows["first"],
        # A window that extends past its anchor contains its signature at several positions.
        "goes_on": lambda windows: windows["last"] > windows["anchor"],
    }
    signature = F.expr("if(n_holders > 2 OR goes_on = 1, signature, NULL) AS signature")
    has_disjoint_runs = F.col("highest") + F.col("minus_lowest") >= matching.min_words
    signature_fn = partial(sign, matching)
    with recurring(
        docs, signature_fn, _WINDOW_SCHEMA, n_shards, maxima, is_self_repeating
    ) as windows:
        matched = windows.where(
            (F.col("source_id") < F.col("latest")) | has_disjoint_runs
        )
        yield matched.select(
            "doc_id", "first", "last", "source_id", _source_shift(), signature
        )


def _source_shift() -> Column:
    return (F.col("at") - F.col("anchor")).alias("shift")


def _follows_source(matching: MatchConfig) -> Column:
    """Build a predicate for runs that come after their source run without overlapping it."""
    is_same_doc = F.col("doc_id") == F.col("source_id")
    starts_after_source = F.col("shift") <= -matching.min_words
    return (F.col("doc_id") > F.col("source_id")) | (is_same_doc & starts_after_source)


def _find_unresolved_windows(
    shared: DataFrame, texts: DataFrame, matches: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return all windows of the signatures that have an unmatched window and untried sources."""
    multi_source = shared.where("signature IS NOT NULL")
    is_repeat = F.expr(
        f"doc_id > source_id OR shift < 0 OR last - first >= {matching.min_words}"
    )
    repeats = multi_source.where(is_repeat).join(
        texts.select("doc_id", "key"), "doc_id"
    )
    passages = matches.select(F.col("key").alias("found_in"), "start", "end")
    is_covered = (F.col("start") <= F.col("first")) & (
        F.col("last") + matching.min_words <= F.col("end")
    )
    unmatched = repeats.join(
        passages, (F.col("key") == F.col("found_in")) & is_covered, "left_anti"
    )
    return multi_source.join(
        stored(unmatched.select("signature").distinct()), "signature", "semi"
    )


def _match_other_sources(
    matches: DataFrame, candidate_texts: DataFrame, matching: MatchConfig, n_shards: int
) -> DataFrame:
    """Extend ``matches`` by comparing unmatched runs with the candidate texts' ``shared`` runs."""
    texts = candidate_texts.select(
        "doc_id", F.array_join("segments", "").alias("text"), "shared"
    )
    joint_signature = F.when(F.col("kind") != _ALONE, F.col("signature")).alias("joint")
    seen_shingles = F.collect_list(
        F.struct("anchor", "n_holders", joint_signature)
    ).alias("seen")
    with recurring(
        texts,
        partial(_compute_shingle_signatures, matching),
        _POSITION_SCHEMA,
        n_shards,
    ) as shingles:
        positions = shingles.select("*", _source_shift()).drop("at")
        repeats_by_doc = (
            positions.where(_follows_source(matching))
            .groupBy("doc_id")
            .agg(seen_shingles)
        )
        with bucketed_briefly(
            candidate_texts.drop("shared").join(repeats_by_doc, "doc_id"), "doc_id"
        ) as pending_texts:
            return matches.union(
                _filter_new_passages(
                    _match_sources_in_blocks(
                        matches, pending_texts, candidate_texts, positions, matching
                    ),
                    matches,
                )
            )


def _match_sources_in_blocks(
    matches: DataFrame,
    pending_texts: DataFrame,
    candidate_texts: DataFrame,
    places: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Match ``pending_texts`` against growing blocks of sources that share their rarest shingles."""
    text = F.array_join("segments", "").alias("text")
    # Neighbouring shingles get the same sampling hash, so their matches merge into one candidate.
    sample_hash = F.pmod(
        F.xxhash64("doc_id", F.floor(F.col("anchor") / matching.width)), F.lit(2**32)
    )
    # Runs dominated by the same frequent shingle are very similar, so try the earliest one first:
    # it matches most of the others.
    is_priority = (F.col("kind") == _ALL_REFRAIN) & ~_follows_source(matching)
    sources = places.select(
        "signature",
        F.col("doc_id").alias("source_id"),
        F.col("anchor").alias("at"),
        F.when(is_priority, 0)
        .otherwise(sample_hash / 2**32 * F.col("n_holders"))
        .alias("turn"),
    )
    block_size = FIRST_BLOCK
    exhausted = places.select("signature", "doc_id", "anchor").limit(0)
    new_matches = matches.limit(0)
    spans = F.collect_set(F.struct("start", "end")).alias("gone")
    while True:
        annotated = _with_passages(pending_texts, matches.union(new_matches), spans)
        probe_input = annotated.select("doc_id", text, "seen", "gone")
        probes = probe_input.mapInArrow(
            partial(_compute_rarest_shingle_signatures, matching),
            f"{_WINDOW_SCHEMA}, n_holders long",
        )
        probes = stored(probes.join(exhausted, exhausted.columns, "left_anti"))
        if probes.isEmpty():
            return new_matches
        hits = probes.join(sources.where(F.col("turn") < block_size), "signature")
        hits = hits.select("*", _source_shift())
        new_matches = new_matches.union(_verified(hits, candidate_texts, matching))
        completed = probes.where(F.col("n_holders") <= block_size).select(
            *exhausted.columns
        )
        block_size = block_size * BLOCK_GROWTH
        exhausted = exhausted.union(completed)
        pending_texts = stored(
            pending_texts.join(probes.select("doc_id").distinct(), "doc_id", "semi")
        )


def _filter_new_passages(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``passages`` not contained in any of ``matches``, each with its earliest source."""
    earliest_source = F.min(F.struct("source_id", "source_start", "similarity")).alias(
        "source"
    )
    deduplicated = passages.groupBy("key", "start", "end").agg(earliest_source)
    known_spans = matches.select("key", "start", "end").toDF("found_in", "low", "high")
    is_covered = F.expr("key = found_in AND low <= start AND `end` <= high")
    return stored(
        deduplicated.join(known_spans, is_covered, "anti").select(
            "key", "start", "end", "source.*"
        )
    )


def _verified(shared: DataFrame, texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Merge windows with the same source and shift into candidates and verify them on the text."""
    # Pad the range so that verification can extend a passage beyond the windows that collided.
    start = F.greatest(F.min("first") - matching.min_words, -F.col("shift"), F.lit(0))
    candidates = stored(
        shared.where(_follows_source(matching))
        .groupBy("doc_id", "source_id", "shift")
        .agg(
            start.alias("start"),
            (start + F.col("shift")).alias("source_start"),
            (F.max("last") + 2 * matching.min_words - start).alias("length"),
        )
    )
    targets = candidates.join(texts.drop("shared"), "doc_id").withColumn(
        "ours", _excerpt("start")
    )
    sources = texts.select(F.col("doc_id").alias("source_id"), "segments")
    referenced_sources = sources.join(
        candidates.select("source_id").distinct(), "source_id", "semi"
    )
    # One source can have a huge number of candidates, so joining within its bucket would be skewed.
    pairs = join_totals(targets.drop("segments"), referenced_sources, "source_id")
    pairs = pairs.withColumn("theirs", _excerpt("source_start")).drop("segments")
    output_schema = (
        f"key {pairs.schema['key'].dataType.simpleString()}, {_PASSAGE_SCHEMA}"
    )
    return stored(
        pairs.mapInArrow(partial(_verify_candidate_pairs, matching), output_schema)
    )


def _excerpt(start: str) -> Column:
    """Concatenate the ``segments`` that cover ``length`` words from the ``start`` column."""
    first_segment = F.floor(F.col(start) / SEGMENT_WORDS).cast("int")
    end_segment = F.ceil((F.col(start) + F.col("length")) / SEGMENT_WORDS).cast("int")
    return F.array_join(
        F.slice("segments", first_segment + 1, end_segment - first_segment), ""
    )


class _Shingles:
    """A flat array of shingle hashes for a batch of texts, with each text's begin and end offset."""

    def __init__(self, texts: pa.Array, matching: MatchConfig):
        words, offsets = arrays.tokenize_lowercase(texts)
        self.hashes = arrays.rolling_hashes(
            arrays.hashes(words), matching.shingle_words
        )
        self.n_words = offsets[-1]
        self.begins = offsets[:-1]
        self.ends = np.maximum(offsets[1:] - matching.shingle_words + 1, self.begins)

    def rows(self, doc_ids: pa.Array, windows: Windows) -> pa.RecordBatch:
        """Convert ``windows`` to a record batch with document ids and document-relative positions."""
        signature, *positions = windows
        text_indices = np.searchsorted(self.ends, windows.anchor, "right")
        relative_positions = [
            (pos - self.begins[text_indices]).astype(np.int32) for pos in positions
        ]
        columns = [
            signature.view(np.int64),
            doc_ids.take(text_indices),
            *relative_positions,
        ]
        return pa.record_batch(
            columns, ["signature", "doc_id", "anchor", "first", "last"]
        )

    def joint(self, places: np.ndarray, frequent_positions: np.ndarray) -> np.ndarray:
        """Combine the shingle hash at each of ``places`` with that of its paired frequent shingle."""
        return arrays.mix64(self.hashes[frequent_positions]) + self.hashes[places]

    def coverage(self, ranges: pa.Array, places: np.ndarray) -> np.ndarray:
        """Count, for each position in ``places``, how many of its text's ``ranges`` contain it."""
        text_indices = ranges.value_parent_indices().to_numpy()
        starts, ends = (
            np.sort(
                np.minimum(
                    self.begins[text_indices] + bound.to_numpy(),
                    self.ends[text_indices],
                )
            )
            for bound in ranges.flatten().flatten()
        )
        return np.searchsorted(starts, places, "right") - np.searchsorted(
            ends, places, "right"
        )

    def marked(self, ranges: pa.Array, end_padding: int = 0) -> np.ndarray:
        """Return a mask of the words inside their text's ``ranges``, extended by ``end_padding``."""
        begins = self.begins[ranges.value_parent_indices().to_numpy()]
        start_counts, end_counts = (
            np.bincount(begins + bound.to_numpy() + padding, minlength=self.n_words + 1)
            for bound, padding in zip(ranges.flatten().flatten(), (0, end_padding))
        )
        return np.cumsum(start_counts[: self.n_words] - end_counts[: self.n_words]) > 0


def _slice_batches(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.iter_slices(batch[text])
    )


def _compute_band_signatures(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_hashes = matching.n_bands * matching.band_hashes
    seeds = arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
    for docs in _slice_batches(batches, "text"):
        shingles = _Shingles(docs["text"], matching)
        window_args = (shingles.begins, shingles.ends, matching.width)
        for band_seeds in seeds.reshape(matching.n_bands, -1):
            windows_by_hash = (
                compact_windows(arrays.mix64(shingles.hashes ^ seed), *window_args)
                for seed in band_seeds
            )
            yield shingles.rows(docs["doc_id"], reduce(intersect, windows_by_hash))


def _compute_exact_run_signatures(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches, "text"):
        shingles = _Shingles(docs["text"], matching)
        n_runs = np.maximum(shingles.ends - shingles.begins - matching.width + 1, 0)
        starts = arrays.concat_ranges(shingles.begins, n_runs)
        starts = starts[shingles.coverage(docs["shared"], starts) >= matching.n_bands]
        starts = starts[shingles.coverage(docs["explained"], starts) == 0]
        signature = shingles.hashes[starts + matching.width - 1]
        for offset in range(0, matching.width, matching.shingle_words):
            signature = arrays.mix64(signature) + shingles.hashes[starts + offset]
        runs = shingles.rows(docs["doc_id"], Windows(signature, starts, starts, starts))

        # Bin identical runs by start position, one run length per bin, and keep only the first and
        # last of each bin, which cover all the words of the others. Bins are aligned to the
        # earliest run, which separates the runs that overlap it from the rest.
        run_keys = runs.select(["doc_id", "signature", "first"]).to_pandas()
        earliest = run_keys.groupby(["doc_id", "signature"], sort=False)[
            "first"
        ].transform("min")
        run_keys["first"] = (run_keys["first"] - earliest) // matching.min_words
        is_redundant = run_keys.duplicated() & run_keys.duplicated(keep="last")
        yield runs.filter(~is_redundant.to_numpy())


def _compute_shingle_signatures(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches, "text"):
        shingles = _Shingles(docs["text"], matching)
        starts = arrays.concat_ranges(shingles.begins, shingles.ends - shingles.begins)
        is_shared = np.zeros(shingles.n_words, bool)
        is_shared[starts] = shingles.marked(docs["shared"], matching.width - 1)[starts]
        for kind, positions, signatures in _signatures_by_kind(
            shingles, starts, matching
        ):
            signatures = signatures[is_shared[positions]]
            positions = positions[is_shared[positions]]
            rows = shingles.rows(
                docs["doc_id"], Windows(signatures, positions, positions, positions)
            )
            kinds = pa.array(np.full(len(positions), kind, np.int8))
            yield rows.drop_columns(["first", "last"]).append_column("kind", kinds)


def _signatures_by_kind(
    shingles: _Shingles, at: np.ndarray, matching: MatchConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(kind, positions, signatures)`` for each kind of signature."""
    hashes, width = shingles.hashes, matching.width
    yield _ALONE, at, hashes[at]
    positions, frequent_positions = find_frequent_shingle_runs(
        hashes, width, MIN_FREQUENT_SHINGLE_COUNT, width
    )
    differs = hashes[positions] != hashes[frequent_positions]
    yield _NEAR_REFRAIN, positions[differs], shingles.joint(
        positions, frequent_positions
    )[differs]
    if len(positions):
        min_dominant_count = width - max_missing_shingles(width, matching.similarity)
        positions, frequent_positions = find_frequent_shingle_runs(
            hashes, width, min_dominant_count, width
        )
        dominant_positions = positions[hashes[positions] == hashes[frequent_positions]]
        yield _ALL_REFRAIN, dominant_positions, shingles.joint(
            dominant_positions, dominant_positions
        )


def _compute_rarest_shingle_signatures(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _slice_batches(batches, "text"):
        shingles = _Shingles(docs["text"], matching)
        text_indices = docs["seen"].value_parent_indices().to_numpy()
        anchors, counts, joint_signatures = docs["seen"].flatten().flatten()
        positions = shingles.begins[text_indices] + anchors.to_numpy()
        counts = counts.to_numpy()
        is_joint = joint_signatures.is_valid().to_numpy(zero_copy_only=False)
        # Texts that share an id also receive each other's positions, which may be out of bounds.
        is_valid = (positions < shingles.ends[text_indices]) & ~is_joint
        n_occurrences = np.zeros(len(shingles.hashes), np.int64)
        np.maximum.at(n_occurrences, positions[is_valid], counts[is_valid])
        joint_counts = dict(
            zip(
                joint_signatures.drop_null().to_numpy().view(np.uint64),
                counts[is_joint],
            )
        )

        unmatched_cumsum = arrays.offsets_of(~shingles.marked(docs["gone"]))
        has_unmatched_word = (
            unmatched_cumsum[matching.shingle_words :]
            > unmatched_cumsum[: -matching.shingle_words]
        )
        probes_by_text = []
        match_args = (matching.width, matching.similarity)
        for begin, end in zip(shingles.begins, shingles.ends):
            probes, frequent_positions = select_probe_positions(
                shingles.hashes[begin:end],
                n_occurrences[begin:end],
                has_unmatched_word[begin:end],
                *match_args,
            )
            probes_by_text.append(
                (begin + probes, begin + frequent_positions, frequent_positions >= 0)
            )
        probes, frequent_positions, has_frequent = map(
            np.concatenate, zip(*probes_by_text)
        )
        signatures, counts = shingles.hashes[probes], n_occurrences[probes]
        signatures[has_frequent] = shingles.joint(
            probes[has_frequent], frequent_positions[has_frequent]
        )
        counts[has_frequent] = [
            joint_counts.get(signature, 0) for signature in signatures[has_frequent]
        ]
        rows = shingles.rows(
            docs["doc_id"], Windows(signatures, probes, probes, probes)
        )
        yield rows.append_column("n_holders", pa.array(counts)).filter(counts > 0)


def _verify_candidate_pairs(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _slice_batches(batches, "ours"):
        target_hashes, target_begins, target_sizes = _excerpt_shingles(
            pairs, "ours", "start", matching
        )
        source_hashes, source_begins, sizes = _excerpt_shingles(
            pairs, "theirs", "source_start", matching
        )
        sizes = np.maximum(np.minimum(target_sizes, sizes), 0)
        aligned = (
            target_hashes[arrays.concat_ranges(target_begins, sizes)],
            source_hashes[arrays.concat_ranges(source_begins, sizes)],
        )
        pair_indices, starts, ends, min_similarities = find_similar_spans_batch(
            *aligned, sizes, matching.width, matching.similarity
        )
        if (is_long_enough := ends - starts >= matching.width).any():
            pair_indices = pair_indices[is_long_enough]
            starts = starts[is_long_enough]
            similarities = min_similarities[is_long_enough]
            ends = ends[is_long_enough] + matching.shingle_words - 1
            verified = pairs.drop_columns(["ours", "theirs"]).take(pair_indices)
            yield pa.record_batch(
                {
                    "key": verified["key"],
                    "start": starts + verified["start"].to_numpy(),
                    "end": ends + verified["start"].to_numpy(),
                    "source_id": verified["source_id"],
                    "source_start": starts + verified["source_start"].to_numpy(),
                    "similarity": similarities,
                }
            )


def _excerpt_shingles(
    pairs: pa.RecordBatch, excerpt_col: str, start: str, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes of all excerpts, and each candidate's offset and shingle count."""
    shingles = _Shingles(pairs[excerpt_col], matching)
    begins = shingles.begins + pairs[start].to_numpy() % SEGMENT_WORDS
    ends = begins + pairs["length"].to_numpy() - matching.shingle_words + 1
    return shingles.hashes, begins, np.minimum(ends, shingles.ends) - begins


def _remove_passages_from_text(
    text: bytes | None, passages: list[dict]
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    data = np.frombuffer(text, np.uint8)
    starts, _, _ = arrays.word_spans(data, np.array([0, len(data)]))
    keep_word = np.ones(len(starts), bool)
    for passage in passages:
        keep_word[passage["start"] : passage["end"]] = False
    keep_byte = np.repeat(
        np.append(True, keep_word), np.diff(starts, prepend=0, append=len(data))
    )
    return data[keep_byte].tobytes().decode(), int((~keep_word).sum())
