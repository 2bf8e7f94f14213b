"""Score toxicity by a k-nearest-neighbour vote of labelled examples, returning them as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors over all their words. A
few abusive words barely change such a vector, so terms associated with the label are upweighted
(supervised term weighting; Debole and Sebastiani, 2003) and no term is dropped. Stems of those
words are added as terms to match word forms unseen in training; stem lengths are learned from the
labels. There is no built-in word list.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import (
    factorize,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    build_struct_lists,
)
from shiftlake.llm.block_max import BlockMaxIndex, Neighbors, SparseVectors
from shiftlake.llm.boosting import sigmoid
from shiftlake.llm.corpus import sample_labelled_texts, sanitize_text
from shiftlake.llm.tasks import add_columns, slice_batch, share_via_storage
from shiftlake.llm.words import (
    Characters,
    TextSegments,
    WordIndex,
    character_table,
    shingle_hashes,
)
from shiftlake.sources.file_tasks import resolve_filesystem
from shiftlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_STEM_LETTERS = range(4, 9)
_STEM_MARKER = "-"
_DEDUP_SHINGLE_WORDS = 5
_EXAMPLES_PER_BATCH = 512
# Every vote includes a neutral prior of this weight, which limits the effect of distant neighbours.
_NEUTRAL_WEIGHT = 0.25
_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id:long, label:int, cosine:double>>"
)
_VOTES_SCHEMA = (
    "example long, vote double, digest binary, rows array<int>, cosines array<double>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The broadcast model indexes up to ``max_examples`` full labelled texts.

    Up to ``max_terms`` terms are selected as discriminative: the log-likelihood ratio (LLR) of
    their association with the label is at least ``min_evidence``, and they are at least
    ``min_lift`` times as frequent in toxic texts as in clean ones. One unrelated term in a million
    reaches an LLR of 24 by chance. A discriminative term's IDF is multiplied by 1 plus its LLR, so
    ``max_terms=0`` gives plain TF-IDF.
    """

    neighbors: int = 15
    max_examples: int = 50_000
    max_terms: int = 5_000
    min_evidence: float = 24.0
    min_lift: float = 20.0


@dataclass(frozen=True)
class Vocabulary:
    """Term ids for the discriminative ``terms``, followed by all other ``words`` in the examples.

    ``word_table`` is the lookup table of word characters used for tokenization.
    """

    terms: pa.Array
    word_table: np.ndarray
    words: WordIndex = field(
        default_factory=lambda: WordIndex(pa.array([], pa.large_string()))
    )

    def __len__(self) -> int:
        return len(self.terms) + len(self.words)

    def counts(self, texts: pa.Array) -> SparseVectors:
        """Count terms per text. Each out-of-vocabulary (OOV) word is listed as id ``len(self)``."""
        words = _words(texts, self.word_table)
        codes, uniques = factorize(words.strings)
        (exact_ids, stem_ids), word_ids = self._telling(uniques), self.words.places(
            uniques
        )
        code_to_id = np.where(
            exact_ids >= 0, exact_ids, len(self) + np.arange(len(uniques))
        )
        code_to_id = np.where(word_ids >= 0, len(self.terms) + word_ids, code_to_id)

        stride = max(len(self) + len(uniques), 1)
        word_stems = stem_ids[codes]
        base_keys = words.owners * stride
        pair_keys = np.concatenate(
            [base_keys + code_to_id[codes], (base_keys + word_stems)[word_stems >= 0]]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        text_indices, term_ids = np.divmod(pair_keys, stride)
        # Sort OOV words by count so the result does not depend on the other texts in the slice.
        is_oov = term_ids >= len(self)
        counts[is_oov] = np.sort(text_indices[is_oov] * 2**32 + counts[is_oov]) % 2**32
        term_ids[is_oov] = len(self)
        return SparseVectors(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), term_ids, counts
        )

    def _telling(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the discriminative term ids of each word and of its stem, or -1 if unmatched."""
        get_prefixes = partial(
            pc.utf8_slice_codeunits, start=0, stop=_STEM_LETTERS.start
        )
        candidates = pc.indices_nonzero(
            pc.is_in(get_prefixes(words), get_prefixes(self.terms))
        )
        matches = np.full((1 + len(_STEM_LETTERS), len(words)), -1)
        for term_ids, forms in zip(
            matches, _iter_words_and_stems(words.take(candidates))
        ):
            term_ids[candidates.to_numpy()] = pc.index_in(forms, self.terms).fill_null(
                -1
            )
        return matches[0], matches[1:].max(axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples and the ``(intercept, slope)`` that convert a vote to log odds.

    ``idf`` includes the boost for discriminative terms, and its last entry is the IDF of
    out-of-vocabulary words. Calibration runs a neighbour search for every example, and the results
    are cached to avoid repeating it: ``answers`` holds the neighbour rows and cosines, and
    ``answered`` maps the digest of an example's term counts to its index in ``answers``.
    """

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    clean_weight: float
    neighbors: int
    calibration: tuple[float, float] = (0.0, 0.0)
    answered: dict[bytes, int] = field(default_factory=dict)
    answers: SparseVectors | None = None

    def vote(
        self, rows: np.ndarray, cosines: np.ndarray, query_weights: np.ndarray
    ) -> float:
        """Return the neighbours' vote, from -1 (clean) to 1 (toxic), weighted by squared cosine.

        ``query_weights`` are the weights of the text's in-vocabulary terms. Out-of-vocabulary words
        scale down all cosines equally and carry no label signal, so the neutral prior is scaled too.
        """
        prior_weight = _NEUTRAL_WEIGHT * (np.square(query_weights).sum() or 1)
        weighted_votes = cosines**2 * np.where(
            self.labels[rows] == 1, 1.0, -self.clean_weight
        )
        return float(
            weighted_votes.sum() / (np.abs(weighted_votes).sum() + prior_weight)
        )

    def score(self, texts: pa.Array) -> dict:
        counts = self.vocabulary.counts(texts)
        vectors = tf_idf(counts, self.idf)
        neighbors = self._nearest(vectors, _hash_term_counts(counts))
        votes = np.array(
            [self.vote(*nearest, vectors[i][1]) for i, nearest in enumerate(neighbors)]
        )
        sizes = [len(rows) for rows, _ in neighbors]
        rows, cosines = map(
            np.concatenate, zip((np.empty(0, np.int64), np.empty(0)), *neighbors)
        )
        intercept, slope = self.calibration
        evidence = build_struct_lists(
            sizes_to_offsets(sizes),
            doc_id=self.doc_ids[rows],
            label=self.labels[rows],
            cosine=cosines,
        )
        return {"score": sigmoid(intercept + slope * votes), "evidence": evidence}

    def _nearest(self, vectors: SparseVectors, digests: list[bytes]) -> list[Neighbors]:
        cache_indices = [self.answered.get(digest) for digest in digests]
        cache_misses = np.flatnonzero([idx is None for idx in cache_indices])
        results = iter(
            self.index.nearest_of_each(vectors.take(cache_misses), self.neighbors)
        )
        return [
            next(results) if idx is None else self.answers[idx] for idx in cache_indices
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Index the texts selected by ``sample_labelled_texts``; ``doc_id`` must be an integer.

    Document frequencies are computed over all of ``docs``, labelled or not. Scores are calibrated
    on the examples' leave-one-out votes. Without usable labels every score is 0.5.
    """
    word_table = character_table(_WORD_CHARACTERS)
    sample = sample_labelled_texts(docs, labels, label_col, settings.max_examples)
    examples, num_toxic, num_clean = _deduplicate_examples(sample, word_table)
    term_counts = _count_terms_by_label(examples, word_table)
    llr_by_term = _select_discriminative_terms(
        term_counts, num_toxic, num_clean, settings
    )
    vocabulary = _build_vocabulary(term_counts, list(llr_by_term), word_table)
    idf = _compute_idf(docs, vocabulary)
    idf[: len(llr_by_term)] *= 1 + np.array(list(llr_by_term.values()))

    vectorized = _with_term_counts(
        examples.select("doc_id", "label", "text"), vocabulary
    ).drop("text")
    vectorized = materialize(vectorized, "counts")
    doc_ids, example_labels, vectors = _build_example_vectors(vectorized, idf)
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(vocabulary)),
        doc_ids,
        example_labels,
        # Correct for class imbalance: clean examples are usually the majority and would dominate.
        clean_weight=(num_toxic / max(num_clean, 1)) ** 0.5,
        neighbors=settings.neighbors,
    )
    with scratch_scope(docs.sparkSession):
        votes = _compute_leave_one_out_votes(vectorized, model)
    rows, cosines = (
        pc.list_flatten(votes[name]).to_numpy() for name in ("rows", "cosines")
    )
    offsets = sizes_to_offsets(pc.list_value_length(votes["rows"]).to_numpy())
    return replace(
        model,
        calibration=_fit_platt_scaling(votes["vote"].to_numpy(), model.labels),
        answered={digest: i for i, digest in enumerate(votes["digest"].to_pylist())},
        answers=SparseVectors(offsets, rows, cosines),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of being toxic) and ``evidence``, based only on the text.

    ``evidence`` lists the ``doc_id``, ``label`` and ``cosine`` of the nearest examples, with ties
    broken by the smaller id. A text that shares no word with any example, such as an empty one, has
    no evidence and gets the calibrated score of a neutral vote.

    Long texts are not truncated. There is one output row per input row, including duplicates and
    null ids, so empty input returns no rows. Existing columns with these names are overwritten.
    """
    model_bc = share_via_storage(docs.sparkSession, model)
    return add_columns(
        docs, sanitize_text(), lambda texts: model_bc.value.score(texts), _SCORES_SCHEMA
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors, weighting each term by ``(1 + log(count)) * idf``.

    Out-of-vocabulary words use the last ``idf`` entry. They add to the norm but never match.
    """
    weights, norms = _compute_weights_and_norms(counts, idf)
    weights /= norms[offsets_to_parent_indices(counts.offsets)]
    in_vocab = np.flatnonzero(counts.terms < len(idf) - 1)
    offsets = np.searchsorted(in_vocab, counts.offsets)
    return SparseVectors(offsets, counts.terms[in_vocab], weights[in_vocab])


def _compute_weights_and_norms(
    counts: SparseVectors, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized TF-IDF weights and the L2 norm of each vector."""
    weights = (1 + np.log(counts.weights)) * idf[np.minimum(counts.terms, len(idf) - 1)]
    return weights, np.sqrt(reduce_lists(weights**2, counts.offsets, dtype=np.float64))


def _words(texts: pa.Array, word_table: np.ndarray) -> TextSegments:
    characters = Characters(pc.utf8_lower(texts))
    return characters.pieces(word_table[characters.points])


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word is longer)."""
    yield words
    lengths = pc.utf8_length(words)
    for stem_length in _STEM_LETTERS:
        longer_words = pc.if_else(pc.greater(lengths, stem_length), words, None)
        yield pc.utf8_replace_slice(
            longer_words, stem_length, sys.maxsize, _STEM_MARKER
        )


def _deduplicate_examples(
    sample: DataFrame, word_table: np.ndarray
) -> tuple[DataFrame, int, int]:
    """Deduplicate by id, then by label and MinHash; return the examples and toxic and clean counts.

    Without this, every word of a heavily duplicated toxic text would appear to predict toxicity.
    """

    def compute_minhash(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, offsets = shingle_hashes(
            _words(texts, word_table), _DEDUP_SHINGLE_WORDS
        )
        return {"sketch": reduce_lists(hashes.view(np.int64), offsets, np.minimum)}

    sample = sample.withColumn("content", F.xxhash64("text"))
    sample = sample.withColumn("row", F.monotonically_increasing_id())
    hashed = materialize(
        add_columns(sample, F.col("text"), compute_minhash, "sketch long"), "sample"
    )
    first_per_id = F.min(F.struct("content", "sketch", "row")).alias("of")
    deduped_by_id = hashed.groupBy("doc_id", "label").agg(first_per_id)
    first_per_hash = F.min(F.struct("doc_id", "of.row")).alias("first")
    selected, metrics = materialize_with_metrics(
        deduped_by_id.groupBy("label", "of.sketch")
        .agg(first_per_hash)
        .select("first.*", "label"),
        "examples",
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    examples = hashed.join(F.broadcast(selected), "row", "left_semi")
    return examples, metrics["toxic"], metrics["clean"]


def _count_terms(batches, word_table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in the toxic and clean texts of each slice."""
    for batch in (part for batch in batches for part in slice_batch(batch)):
        words = _words(batch["text"], word_table)
        labels = batch["label"].to_numpy()
        codes, uniques = factorize(words.strings)
        text_indices, codes = _distinct_pairs(words.owners, codes)
        for forms in _iter_words_and_stems(uniques):
            code_to_id, terms = factorize(forms.fill_null(""))
            has_form = forms.is_valid().to_numpy(zero_copy_only=False)[codes]
            rows, term_ids = _distinct_pairs(
                text_indices[has_form], code_to_id[codes[has_form]]
            )
            counts = np.bincount(2 * term_ids + labels[rows], minlength=2 * len(terms))
            clean, toxic = counts.reshape(-1, 2).T
            yield pa.record_batch(
                {"term": terms.cast(pa.string()), "toxic": toxic, "clean": clean}
            )


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    stride = int(codes.max(initial=0)) + 1
    return np.divmod(pc.unique(text_indices * stride + codes).to_numpy(), stride)


def _count_terms_by_label(examples: DataFrame, word_table: np.ndarray) -> DataFrame:
    """Return per-label document frequencies for all words, and for stems seen in toxic examples."""
    partial_counts = examples.select("label", "text").mapInArrow(
        partial(_count_terms, word_table=word_table),
        "term string, toxic long, clean long",
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    is_word = ~F.col("term").endswith(_STEM_MARKER)
    return materialize(totals.filter(is_word | (F.col("toxic") > 0)), "terms")


def _select_discriminative_terms(
    term_counts: DataFrame, num_toxic: int, num_clean: int, settings: ToxicitySettings
) -> dict[str, float]:
    """Return the terms associated with toxic texts and their log-likelihood ratios (Dunning, 1993).

    This only determines which terms are upweighted; all other words remain in the vectors.
    """

    def unnormalized_entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            F.when(count > 0, count * F.log(total / count)).otherwise(0)
            for count in counts
        )

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    llr = 2 * (
        unnormalized_entropy(F.lit(num_toxic), F.lit(num_clean))
        - unnormalized_entropy(toxic_freq, clean_freq)
        - unnormalized_entropy(num_toxic - toxic_freq, num_clean - clean_freq)
    )
    candidates = term_counts.filter(
        (llr >= settings.min_evidence)
        & (toxic_freq * num_clean >= settings.min_lift * clean_freq * num_toxic)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(settings.max_terms)
    llr_by_term = dict(top_terms.select("term", llr).collect())
    return {
        term: llr_by_term[term] for term in _drop_redundant_stems(list(llr_by_term))
    }


def _build_vocabulary(
    term_counts: DataFrame, top_terms: list[str], word_table: np.ndarray
) -> Vocabulary:
    """Build the vocabulary, giving frequent words the lowest ids for better memory locality."""
    terms = pa.array(top_terms, pa.large_string())
    log_doc_freq = F.log2(F.col("toxic") + F.col("clean")).cast("byte").alias("texts")
    word_freqs = term_counts.filter(~F.col("term").endswith(_STEM_MARKER)).select(
        "term", log_doc_freq
    )
    ranked = word_freqs.toArrow().sort_by(
        [("texts", "descending"), ("term", "ascending")]
    )
    words = ranked["term"].cast(pa.large_string()).combine_chunks()
    return Vocabulary(
        terms, word_table, WordIndex(words.filter(pc.invert(pc.is_in(words, terms))))
    )


def _drop_redundant_stems(ranked_terms: list[str]) -> list[str]:
    """Drop prefixes and extensions of higher-ranked stems, so a word matches at most one stem."""
    selected = []
    seen_stems = set()
    seen_prefixes = set()
    for term in ranked_terms:
        if term.endswith(_STEM_MARKER):
            stem = term.removesuffix(_STEM_MARKER)
            prefixes = {stem[:stem_length] for stem_length in _STEM_LETTERS}
            if stem in seen_prefixes or prefixes & seen_stems:
                continue
            seen_stems.add(stem)
            seen_prefixes |= prefixes
        selected.append(term)
    return selected


def _with_term_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = share_via_storage(docs.sparkSession, vocabulary)

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        counts = vocabulary_bc.value.counts(texts)
        columns = {"terms": counts.terms, "uses": counts.weights}
        return {
            name: pa.ListArray.from_arrays(counts.offsets, values.astype(np.int32))
            for name, values in columns.items()
        }

    return add_columns(
        docs, sanitize_text(), vectorize, "terms array<int>, uses array<int>"
    )


def _batch_to_count_vectors(batch: pa.RecordBatch) -> SparseVectors:
    term_ids, counts = (batch[name].flatten().to_numpy() for name in ("terms", "uses"))
    return SparseVectors(
        sizes_to_offsets(batch["terms"].value_lengths().to_numpy()), term_ids, counts
    )


def _read_batches(materialized: DataFrame) -> Iterator[pa.RecordBatch]:
    """Stream a materialized table in small batches; collecting would hold two copies in memory."""
    for uri in materialized.inputFiles():
        filesystem, path = resolve_filesystem(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            yield from parquet_file.iter_batches(_EXAMPLES_PER_BATCH, use_threads=False)


@dataclass(frozen=True)
class _LazyTfIdf(SparseVectors):
    """Vectors stored as term counts to save memory, and converted to TF-IDF as they are read.

    ``damped`` maps each count to ``1 + log(count)``, and ``lengths`` holds the L2 norms of the
    unnormalized vectors.
    """

    idf: np.ndarray
    damped: np.ndarray
    lengths: np.ndarray

    def weights_of(self, rows: np.ndarray) -> np.ndarray:
        return self.damped.take(super().weights_of(rows), mode="clip")

    def take(self, rows: np.ndarray) -> SparseVectors:
        subset = super().take(rows)
        norms = self.lengths[rows].repeat(self.sizes(rows))
        return replace(subset, weights=subset.weights * self.idf[subset.terms] / norms)

    def products(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        zero_buffer: np.ndarray,
    ) -> np.ndarray:
        return (
            super().products(rows, terms, weights * self.idf[terms], zero_buffer)
            / self.lengths[rows]
        )


def _build_example_vectors(
    vectorized: DataFrame, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    """Return the examples' ids, labels and TF-IDF vectors, sorted by id."""
    metadata = (
        vectorized.select("doc_id", "label", F.size("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, labels, sizes = (column.to_numpy() for column in metadata.columns)
    offsets = sizes_to_offsets(sizes)
    term_ids, counts = (np.empty(offsets[-1], np.int32) for _ in range(2))
    norms = np.empty(len(doc_ids))
    for batch in _read_batches(vectorized):
        batch_counts = _batch_to_count_vectors(batch)
        rows = np.searchsorted(doc_ids, batch["doc_id"].to_numpy())
        positions = concat_ranges(offsets[rows], sizes[rows])
        term_ids[positions], counts[positions] = (
            batch_counts.terms,
            batch_counts.weights,
        )
        norms[rows] = _compute_weights_and_norms(batch_counts, idf)[1]
    max_count = counts.max(initial=0)
    counts = counts.astype(np.min_scalar_type(max_count))
    sublinear_tf = 1 + np.log(np.arange(max_count + 1).clip(1))
    vectors = _LazyTfIdf(offsets, term_ids, counts, idf, sublinear_tf, norms)
    return doc_ids.astype(np.int64), labels, vectors


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return each term's smoothed IDF, followed by the IDF of an out-of-vocabulary word.

    Out-of-vocabulary words are assigned a document frequency of 1. The total number of documents is
    counted with a sentinel term that is added to every document.
    """
    vocabulary_bc = share_via_storage(docs.sparkSession, vocabulary)
    vocab_size = len(vocabulary)

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size + 1, np.int64)
        for batch in (part for batch in batches for part in slice_batch(batch)):
            term_ids = vocabulary_bc.value.counts(batch["text"]).terms
            np.add.at(doc_counts, term_ids[term_ids < vocab_size], 1)
            doc_counts[vocab_size] += len(batch)
        seen_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch({"term": seen_ids, "texts": doc_counts[seen_ids]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_docs, "term long, texts long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(vocab_size + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 1)))


def _compute_leave_one_out_votes(
    vectorized: DataFrame, model: ToxicityModel
) -> pa.Table:
    """Return each example's nearest neighbours and leave-one-out vote, sorted by example index."""
    model_bc = share_via_storage(vectorized.sparkSession, model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_bc.value
        for batch in (part for batch in batches for part in slice_batch(batch)):
            example_indices = np.searchsorted(model.doc_ids, batch["doc_id"].to_numpy())
            counts = _batch_to_count_vectors(batch)
            vectors = tf_idf(counts, model.idf)
            neighbors = model.index.nearest_of_each(vectors, model.neighbors + 1)
            votes = []
            for i, (rows, cosines) in enumerate(neighbors):
                others = np.flatnonzero(rows != example_indices[i])[: model.neighbors]
                votes.append(model.vote(rows[others], cosines[others], vectors[i][1]))
            rows, cosines = (
                [nearest[i][: model.neighbors] for nearest in neighbors] for i in (0, 1)
            )
            yield pa.record_batch(
                {
                    "example": example_indices,
                    "vote": np.array(votes),
                    "digest": pa.array(_hash_term_counts(counts), pa.binary()),
                    "rows": pa.array(rows, pa.list_(pa.int64())).cast(
                        pa.list_(pa.int32())
                    ),
                    "cosines": pa.array(cosines, pa.list_(pa.float64())),
                }
            )

    return (
        vectorized.mapInArrow(compute_votes, _VOTES_SCHEMA).toArrow().sort_by("example")
    )


def _hash_term_counts(counts: SparseVectors) -> list[bytes]:
    """Return one digest per text. Texts with identical term counts have the same digest."""
    pairs = np.column_stack([counts.terms, counts.weights]).astype(np.int32)
    spans = map(slice, counts.offsets[:-1], counts.offsets[1:])
    return [
        hashlib.blake2b(pairs[span].tobytes(), digest_size=16).digest()
        for span in spans
    ]


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the votes. Label smoothing (Platt, 1999) keeps the fit finite."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    coefs, ridge = np.zeros(2), 0.01 * np.eye(2)
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + ridge
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + ridge @ coefs
        )
        coefs -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-9:
            return float(coefs[0]), float(coefs[1])
    raise ArithmeticError("the calibration of the votes has not settled")
