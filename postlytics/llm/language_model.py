"""Document scoring with a hidden Markov language model trained on the corpus.

Texts are tokenized into words, with ASCII letters lowercased, plus one end token. Hidden states
emit *symbols*: each frequent token has its own, while rare words are bucketed by their last byte
and weighted within the bucket by their smoothed counts. This keeps the model sent to the tasks
during Baum-Welch at a fixed size, while the word count table grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from postlytics.llm.arrays import build_list_array, offsets_to_row_indices
from postlytics.llm.batches import Columns, map_texts, sum_over_texts, make_text_udf
from postlytics.llm.documents import doc_key, join_doc_attributes
from postlytics.llm.hmm import HiddenMarkovModel
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace

SMOOTHING = 0.1
SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

_END_TOKEN = b"\n"
_RARE_SYMBOLS = 256
_SYMBOL_DTYPE = np.dtype("<u2")
_TEXT_BYTES = 4 << 20
_SEQUENCE_BYTES = 1 << 17


def score_likelihood(
    docs: DataFrame,
    training: Column,
    states: int = 8,
    iterations: int = 6,
    emitted_words: int = 8192,
    listed_words: int = 400_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the
    exact log10 probability of the whole text) and ``base_score`` (the same under a smoothed
    unigram model). A null or empty text is a single end token. Training rows are not
    deduplicated, and scores remain finite even if the training set is empty.

    At most ``emitted_words`` tokens get a dedicated symbol. Counts for up to ``listed_words``
    tokens are sent to the tasks and the rest are looked up with a join, with the same result.
    """
    if (
        not 0
        <= emitted_words
        <= min(listed_words, np.iinfo(_SYMBOL_DTYPE).max - _RARE_SYMBOLS)
    ):
        raise ValueError(
            "emitted_words must fit in 16 bits and may not exceed listed_words"
        )
    input_df = docs.select(doc_key().alias("doc"), training.alias("training"), "text")
    with Workspace(docs.sparkSession, "language-model") as workspace:
        batch_counts_df = map_texts(
            input_df.filter("training").select("text"),
            _count_tokens,
            "word binary, n long",
            _TEXT_BYTES,
        )
        counts_df = workspace.table(
            batch_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        lexicon = Lexicon.of(counts_df, emitted_words, listed_words)
        encoded_df = workspace.table(
            map_texts(
                input_df, lexicon.encode, Lexicon.ENCODED, _TEXT_BYTES
            ).withColumn("row", monotonically_increasing_id())
        )
        model = HiddenMarkovModel.initial(states, lexicon.masses, seed)
        train_df = encoded_df.filter("training").select(col("symbols").alias("text"))
        for _ in range(iterations):
            e_step = partial(_add_expected_counts, model)
            expected_counts = sum_over_texts(
                train_df, e_step, model.counts_shape, _SEQUENCE_BYTES
            )
            model = model.reestimated(expected_counts)
        scores_df = workspace.result(
            _compute_scores(encoded_df, counts_df, lexicon, model).dropDuplicates(
                ["doc"]
            )
        )
    return join_doc_attributes(
        docs, scores_df, lambda attrs: {name: attrs[name] for name in SCORE_COLUMNS}
    )


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of the most frequent tokens, with their counts, symbols and corpus totals."""

    ENCODED = (
        "doc struct<doc_id:long,content:long>, training boolean, symbols binary, n_tokens long,"
        " listed_log double, mass_log double, unlisted array<binary>"
    )

    words: pa.Array
    counts: np.ndarray
    emitted: int
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts_df: DataFrame, emitted_words: int, listed_words: int) -> Lexicon:
        """Build the lexicon, taking the frequency cutoff from a histogram to avoid a global sort."""
        freq_bin = floor(log2("n") * 4)
        last_byte = conv(F.hex(substring("word", -1, 1)), 16, 10).cast("long")
        histogram = (
            counts_df.groupBy(freq_bin, last_byte).agg(count("*"), F.sum("n")).collect()
        )
        freq_bins, last_bytes, n_words, n_tokens = (
            np.array(histogram, np.int64).reshape(-1, 4).T
        )
        cumulative_words = np.bincount(freq_bins, n_words)[::-1].cumsum()
        vocab = counts_df.filter(
            freq_bin >= int((cumulative_words > listed_words).sum())
        ).toArrow()
        vocab = vocab.sort_by([("n", "descending"), ("word", "ascending")])
        n_emitted = int(
            cumulative_words[cumulative_words <= emitted_words].max(initial=0)
        )

        words = vocab["word"].combine_chunks()
        frequencies = vocab["n"].to_numpy()
        emitted_masses = frequencies[:n_emitted] + SMOOTHING
        bucket_masses = np.bincount(
            last_bytes, n_tokens + SMOOTHING * n_words, _RARE_SYMBOLS
        )
        rare_masses = bucket_masses - np.bincount(
            _last_bytes(words[:n_emitted]), emitted_masses, _RARE_SYMBOLS
        )
        masses = np.concatenate((rare_masses + SMOOTHING, emitted_masses))
        return cls(
            words,
            frequencies,
            n_emitted,
            masses,
            int(n_tokens.sum()),
            int(n_words.sum()),
        )

    def encode(self, batch: pa.RecordBatch, texts: Texts) -> Columns:
        """Encode texts as symbols and sum the score contributions of in-vocabulary tokens."""
        unique_tokens, codes, offsets = _tokenize(texts)
        vocab_idx = (
            pc.index_in(unique_tokens, self.words.cast(unique_tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        has_own_symbol = (vocab_idx >= 0) & (vocab_idx < self.emitted)
        symbols = np.where(
            has_own_symbol, _RARE_SYMBOLS + vocab_idx, _last_bytes(unique_tokens)
        )
        log_counts = np.zeros(len(unique_tokens))
        log_counts[vocab_idx >= 0] = np.log10(
            self.counts[vocab_idx[vocab_idx >= 0]] + SMOOTHING
        )
        rows = offsets_to_row_indices(offsets)
        is_oov = (vocab_idx < 0)[codes]
        packed = Texts(
            symbols.astype(_SYMBOL_DTYPE)[codes].view(np.uint8),
            offsets * _SYMBOL_DTYPE.itemsize,
        )
        return {
            "doc": batch["doc"],
            "training": batch["training"],
            "symbols": packed.to_arrow(),
            "n_tokens": np.diff(offsets),
            "listed_log": np.bincount(rows, log_counts[codes]),
            "mass_log": np.bincount(rows, np.log10(self.masses[symbols])[codes]),
            "unlisted": build_list_array(
                rows[is_oov], len(texts), unique_tokens.take(codes[is_oov])
            ),
        }


def _compute_scores(
    encoded_df: DataFrame,
    counts_df: DataFrame,
    lexicon: Lexicon,
    model: HiddenMarkovModel,
) -> DataFrame:
    oov_stats_df = (
        encoded_df.select("row", explode("unlisted").alias("word"))
        .join(counts_df, "word", "left")
        .groupBy("row")
        .agg(
            count_if(isnull("n")).alias("unknown"),
            F.sum(log10(zeroifnull("n") + SMOOTHING)).alias("unlisted_log"),
        )
    )
    log_likelihood_udf = make_text_udf(
        lambda packed: pa.array(model.log10_likelihoods(*_unpack_sequences(packed))),
        "double",
        _SEQUENCE_BYTES,
    )
    log_count_sum = col("listed_log") + zeroifnull("unlisted_log")
    log_normalizer = float(
        np.log10(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1))
    )
    return (
        encoded_df.drop("unlisted")
        .withColumn("symbols_log", log_likelihood_udf("symbols"))
        .join(oov_stats_df, "row", "left")
        .select(
            "doc",
            "n_tokens",
            (col("n_tokens") - zeroifnull("unknown")).alias("n_known"),
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
            (col("symbols_log") + log_count_sum - col("mass_log")).alias("score"),
        )
    )


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct tokens, each token's dictionary code, and the row offsets."""
    words = texts.lowered().words()
    encoded = words.to_arrow().dictionary_encode()
    unique_tokens = pa.concat_arrays(
        [encoded.dictionary, pa.array([_END_TOKEN], pa.large_binary())]
    )
    codes = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(unique_tokens) - 1
    )
    return unique_tokens, codes, words.offsets + np.arange(len(words.offsets))


def _count_tokens(_: pa.RecordBatch, texts: Texts) -> Columns:
    unique_tokens, codes, _ = _tokenize(texts)
    return {"word": unique_tokens, "n": np.bincount(codes)}


def _last_bytes(words: pa.Array) -> np.ndarray:
    word_bytes = Texts.of(words)
    return word_bytes.data[word_bytes.offsets[1:] - 1]


def _unpack_sequences(packed: Texts) -> tuple[np.ndarray, np.ndarray]:
    return packed.data.view(_SYMBOL_DTYPE), packed.offsets // _SYMBOL_DTYPE.itemsize


def _add_expected_counts(
    model: HiddenMarkovModel, total: np.ndarray, _: pa.RecordBatch, packed: Texts
) -> None:
    total += model.expected_counts(*_unpack_sequences(packed))
