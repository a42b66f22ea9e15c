"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, character n-grams and lexicon entry. Labels exist only at the
document level, so the CRF is trained on synthetic code-switched text built from sampled passages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.chain_crf import Posterior
from deskwatch.llm.documents import unique_column_name
from deskwatch.llm.numerics import Adagrad, run_offsets, positions_in_runs
from deskwatch.llm.sampling import (
    SampleLimits,
    deduplicate_labels,
    sample_labelled_documents,
)
from deskwatch.llm.words import (
    CHUNK_CHARS,
    TokenizedTexts,
    iter_split_bounds,
    iter_text_chunks,
)

UNDETERMINED_LANGUAGE = "und"
DEFAULT_SAMPLE = SampleLimits(rows=4000, text_bytes=12 << 20)
# With this many languages the broadcast weights take 64 MB.
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_LEXICON_BITS = 31
_LEXICON_WORDS = 50_000
_LEXICON_MIN_TEXTS = 3
_PIECE_SIZES = (1, 2, 3)
_NUM_BATCHES = 200
_PASSAGES_PER_BATCH = 200
_PASSAGE_WORDS = 30
_PASSAGE_CHARS = 400
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<start: long, end: long, lang: string, confidence: double>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of common words, with each language's usage share minus the uniform share."""

    hashes: np.ndarray
    leanings: np.ndarray

    def look_up(self, words: TokenizedTexts) -> np.ndarray:
        """Return per-language scores for each distinct word, or zeros if out of vocabulary."""
        word_hashes = words.whole_buckets(_LEXICON_BITS)
        indices = np.searchsorted(self.hashes, word_hashes)
        in_lexicon = np.append(self.hashes, -1)[indices] == word_hashes
        scores = np.zeros((len(word_hashes), self.leanings.shape[1]))
        scores[in_lexicon] = self.leanings[indices[in_lexicon]]
        return scores


class _Features:
    """Affix buckets and lexicon entries per distinct word, and n-gram buckets per character."""

    def __init__(self, words: TokenizedTexts, lexicon: Lexicon) -> None:
        self.words = words
        affix_fns = (words.prefix_buckets, words.suffix_buckets)
        self.affixes = [
            affix_fn(n, _FEATURE_BITS) for affix_fn in affix_fns for n in _PIECE_SIZES
        ]
        self.grams = [words.gram_buckets(n, _FEATURE_BITS) for n in _PIECE_SIZES]
        self.leanings = lexicon.look_up(words)


class _Spans(NamedTuple):
    """Spans of consecutive words with the same predicted label, and their summed marginals."""

    owners: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    expected: np.ndarray

    def merged(self) -> "_Spans":
        run_starts = np.flatnonzero(
            np.diff(self.labels, prepend=-1) | np.diff(self.owners, prepend=-1)
        )
        sums = (
            np.add.reduceat(values, run_starts)
            for values in (self.words, self.expected)
        )
        ends = np.maximum.reduceat(self.ends, run_starts)
        return _Spans(
            self.owners[run_starts],
            self.labels[run_starts],
            self.starts[run_starts],
            ends,
            *sums,
        )


def _decode_spans(
    words: TokenizedTexts, marginals: np.ndarray, offset: int = 0
) -> _Spans:
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    bounds = (words.starts + offset, words.ends + offset)
    word_counts = np.ones(len(text_indices))
    return _Spans(
        text_indices, marginals.argmax(axis=1), *bounds, word_counts, marginals
    ).merged()


@dataclass(frozen=True)
class LanguageModel:
    """The CRF's labels and its weights for hashed features, the lexicon and transitions."""

    languages: list[str]
    lexicon: Lexicon
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, features: _Features) -> np.ndarray:
        words = features.words
        weights = self.feature_weights
        char_scores = sum(weights.take(buckets, axis=0) for buckets in features.grams)
        scores = features.leanings @ self.lexicon_weights + np.add.reduceat(
            char_scores, words.firsts
        )
        scores += sum(weights.take(buckets, axis=0) for buckets in features.affixes)
        return scores.take(words.kinds, axis=0)

    def posterior(self, features: _Features, lengths: np.ndarray) -> Posterior:
        return Posterior(self._emissions(features), self.transitions, lengths)

    def _between(
        self, chunk: str, forward_msg: np.ndarray, backward_msg: np.ndarray
    ) -> tuple:
        """Return a chunk's words and marginals, given the messages from the adjacent chunks."""
        words = TokenizedTexts([chunk])
        emissions = self._emissions(_Features(words, self.lexicon))
        emissions[:1] += np.log(forward_msg)
        emissions[-1:] += np.log(backward_msg)
        return words, Posterior(emissions, self.transitions, words.counts).marginals()

    def _spans_in_pieces(self, text: str, chunk_chars: int) -> Iterator[_Spans]:
        """Run exact forward-backward one chunk at a time, passing only messages between chunks."""
        bounds = list(iter_split_bounds(text, chunk_chars))
        uniform = np.ones(len(self.languages))
        potentials = np.exp(self.transitions - self.transitions.max())
        forward_msg = uniform
        backward_msgs = [uniform]
        for start, stop in reversed(bounds[1:]):
            _, marginals = self._between(text[start:stop], uniform, backward_msgs[-1])
            backward_msgs.append(
                potentials @ marginals[0] if len(marginals) else backward_msgs[-1]
            )
        for (start, stop), backward_msg in zip(bounds, reversed(backward_msgs)):
            words, marginals = self._between(
                text[start:stop], forward_msg, backward_msg
            )
            forward_msg = (
                (marginals[-1] / backward_msg) @ potentials
                if len(marginals)
                else forward_msg
            )
            yield _decode_spans(words, marginals, start)

    def _spans(self, texts: Sequence[str], chunk_chars: int) -> _Spans:
        if len(texts) == 1 and len(texts[0]) > chunk_chars:
            fields = zip(*self._spans_in_pieces(texts[0], chunk_chars))
            return _Spans(*map(np.concatenate, fields)).merged()
        words = TokenizedTexts(texts)
        posterior = self.posterior(_Features(words, self.lexicon), words.counts)
        return _decode_spans(words, posterior.marginals())

    def label(
        self, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
    ) -> pa.StructArray:
        """Return each text's dominant language, that language's expected word share, and spans."""
        decoded = self._spans(texts, chunk_chars)
        lang_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        span_counts = (decoded.words, *decoded.expected.T)
        word_counts, *expected_counts = (
            np.bincount(decoded.owners, values, len(texts)) for values in span_counts
        )
        dominant_labels = np.where(
            word_counts > 0, np.argmax(expected_counts, axis=0), len(self.languages)
        )
        share = (np.max(expected_counts, axis=0) / np.maximum(word_counts, 1)).round(6)
        confidence = (
            decoded.expected[np.arange(len(decoded.labels)), decoded.labels]
            / decoded.words
        )
        spans = pa.StructArray.from_arrays(
            [
                decoded.starts,
                decoded.ends,
                lang_names.take(decoded.labels),
                confidence.round(6),
            ],
            ["start", "end", "lang", "confidence"],
        )
        offsets = run_offsets(np.bincount(decoded.owners, minlength=len(texts))).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [
                lang_names.take(dominant_labels),
                share,
                pa.ListArray.from_arrays(offsets, spans),
            ],
            ["lang_pred", "score", "spans"],
        )


def _build_lexicon(
    texts: Sequence[str], labels: np.ndarray, num_languages: int
) -> Lexicon:
    """Build a lexicon from the per-language document frequencies of the most common words."""
    hashes_per_text = [
        TokenizedTexts([text]).whole_buckets(_LEXICON_BITS) for text in texts
    ]
    all_hashes = np.concatenate([np.empty(0, np.int32), *hashes_per_text])
    hash_labels = np.repeat(labels, [len(hashes) for hashes in hashes_per_text])
    hashes, doc_freq = np.unique(all_hashes, return_counts=True)
    top_indices = np.argsort(-doc_freq, kind="stable")[:_LEXICON_WORDS]
    hashes = np.sort(hashes[top_indices[doc_freq[top_indices] >= _LEXICON_MIN_TEXTS]])
    in_lexicon = np.isin(all_hashes, hashes)
    rates = np.zeros((len(hashes), num_languages), np.float32)
    np.add.at(
        rates,
        (np.searchsorted(hashes, all_hashes[in_lexicon]), hash_labels[in_lexicon]),
        1,
    )
    rates /= np.maximum(np.bincount(labels, minlength=num_languages), 1)
    return Lexicon(hashes, rates / rates.sum(axis=1, keepdims=True) - 1 / num_languages)


def _code_switched_batches(
    texts: Sequence[str], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[TokenizedTexts, np.ndarray, np.ndarray]]:
    """Yield batches of tokenized random passages, with word labels and sequence lengths."""

    def sample_passage(text: str) -> str:
        char_start = rng.integers(max(len(text) - _PASSAGE_CHARS, 0) + 1)
        tokens = text[char_start : char_start + _PASSAGE_CHARS].split()
        length = rng.integers(1, _PASSAGE_WORDS + 1)
        token_start = rng.integers(max(len(tokens) - length, 0) + 1)
        return " ".join(tokens[token_start : token_start + length])

    for _ in range(_NUM_BATCHES):
        text_indices = rng.integers(len(texts), size=_PASSAGES_PER_BATCH)
        words = TokenizedTexts([sample_passage(texts[index]) for index in text_indices])
        sequence_ids = np.cumsum(rng.integers(2, size=len(text_indices)))
        lengths = np.bincount(sequence_ids, words.counts).astype(np.int64)
        yield words, np.repeat(labels[text_indices], words.counts), lengths


def train_language_model(
    texts: Sequence[str], langs: Sequence[str], seed: int
) -> LanguageModel:
    """Train the CRF with Adagrad, maximising conditional likelihood on code-switched batches."""
    languages = sorted(set(langs)) or [UNDETERMINED_LANGUAGE]
    num_languages = len(languages)
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} languages are more than the {MAX_LANGUAGES} that a model holds"
        )
    labels = np.array([languages.index(lang) for lang in langs], np.int64)
    model = LanguageModel(
        languages,
        _build_lexicon(texts, labels, num_languages),
        np.zeros((1 << _FEATURE_BITS, num_languages), np.float32),
        np.zeros((num_languages, num_languages)),
        np.zeros((num_languages, num_languages)),
    )
    if num_languages == 1:
        return model
    feature_opt = Adagrad(model.feature_weights, rate=0.1, damping=0.1)
    lexicon_opt = Adagrad(model.lexicon_weights, 0.3)
    transition_opt = Adagrad(model.transitions, 0.5)
    for words, word_labels, lengths in _code_switched_batches(
        texts, labels, np.random.default_rng(seed)
    ):
        features = _Features(words, model.lexicon)
        posterior = model.posterior(features, lengths)
        one_hot = np.eye(num_languages)[word_labels]
        word_grads = np.zeros((len(words.lengths), num_languages))
        np.add.at(word_grads, words.kinds, posterior.marginals() - one_hot)
        char_grads = np.repeat(word_grads, words.lengths, axis=0)
        feature_opt.step_rows(
            np.concatenate(features.affixes + features.grams),
            np.concatenate(
                [word_grads] * len(features.affixes)
                + [char_grads] * len(features.grams)
            ),
        )
        lexicon_opt.step(features.leanings.T @ word_grads)
        successors = np.flatnonzero(positions_in_runs(lengths))
        transition_opt.step(
            posterior.expected_transitions()
            - one_hot[successors - 1].T @ one_hot[successors]
        )
    return model


def fit_language_model(
    docs: DataFrame, sample_limits: SampleLimits = DEFAULT_SAMPLE, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from a bounded sample of documents with an id and lang.

    If there are no such documents, the model predicts ``und`` for every text.
    """
    sample_df = sample_labelled_documents(
        docs, deduplicate_labels(docs, "lang"), sample_limits
    )
    rows = sorted(
        sample_df.select("position", "label", F.coalesce("text", F.lit(""))).collect()
    )
    return train_language_model(
        [row[2] for row in rows], [row[1] for row in rows], seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` from each row's full text, without a shuffle.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name,
    and ``score`` is its share of the words. ``spans`` lists each single-language span with its
    zero-based, end-exclusive character offsets and the mean probability of its words.

    Null texts and texts without letters get ``und``, score 0 and no spans. Very long texts are
    processed in chunks to bound memory use, which does not affect the result. Duplicate rows get
    the same labels, existing output columns are overwritten, and empty input returns no rows.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def predict_languages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.label(chunk) for chunk in iter_text_chunks(texts)]
        )

    result_col = unique_column_name(docs, "_language")
    text_with_letters = F.when(
        F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary")
    )
    output_cols = {
        name: F.col(result_col)[name] for name in ("lang_pred", "score", "spans")
    }
    return (
        docs.withColumn(result_col, predict_languages(text_with_letters))
        .withColumns(output_cols)
        .drop(result_col)
    )
