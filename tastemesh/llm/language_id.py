"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from labelled text. A document is split into its longest
matching phrases under each automaton, and the language with the lowest weighted count is predicted.
Counts are weighted by the log of the sample size, since larger samples give any text longer matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, regexp_extract_all

from tastemesh.llm.batches import with_derived_columns
from tastemesh.llm.cross_parsing import Alphabet, EncodedBlocks, PhraseParser
from tastemesh.llm.documents import hash_uniform, unwrap_document, wrap_document
from tastemesh.operators.ordering import top_k
from tastemesh.sources.tables import literal_table

UNDETERMINED = "und"
PASSAGE_CHARS = 256
MAX_PASSAGES = 2048
MIN_SCORE = 0.5

# Random variation in a count of n phrases is roughly this factor times sqrt(n).
_COUNT_NOISE = 0.25
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_char double"


class LanguageModel:
    """A classifier with one phrase parser per language, built from its sample passages."""

    def __init__(self, samples: Mapping[str, Sequence[str]]) -> None:
        self.languages = sorted(samples)
        self._alphabet = Alphabet(
            [passage for sample in samples.values() for passage in sample]
        )
        self._parsers = [
            PhraseParser(samples[lang], self._alphabet) for lang in self.languages
        ]

    def predict(self, texts: pa.Array) -> list:
        """Return each text's predicted language, score and cross-entropy in bits per symbol."""
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        symbols, offsets = self._alphabet.encode(
            [text.decode(errors="replace") for text in encoded]
        )
        blocks = EncodedBlocks(symbols, offsets)
        phrase_counts = np.column_stack(
            [parser.count_phrases(blocks) for parser in self._parsers]
        )
        bits_per_phrase = np.log2([parser.sample_size + 1 for parser in self._parsers])
        bits = phrase_counts * bits_per_phrase
        min_bits = bits.min(axis=1)
        noise = (
            _COUNT_NOISE * np.sqrt(phrase_counts.min(axis=1)) * bits_per_phrase.mean()
        )
        scores = 1 / np.exp((min_bits[:, None] - bits) / noise[:, None]).sum(axis=1)
        has_no_letters = np.diff(offsets) == 1
        label_indices = np.where(
            has_no_letters, len(self.languages), bits.argmin(axis=1)
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            np.where(has_no_letters, 0.0, scores),
            pa.array(min_bits / np.diff(offsets), mask=has_no_letters),
        ]


def fit(train_df: DataFrame, max_passages: int = MAX_PASSAGES) -> LanguageModel:
    """Fit a model covering every `lang` on a bounded sample of the `doc_id, text, lang` rows.

    The sample has at most `max_passages` distinct passages of up to `PASSAGE_CHARS` characters,
    split evenly across languages, which bounds the size of the model sent to tasks. Sampling is
    deterministic. Rows with a null language or no letters contribute no passages.
    """
    train_df = train_df.selectExpr("doc_id", "text", "string(lang) AS lang").dropna(
        subset="lang"
    )
    counts = train_df.groupBy("lang").count().take(max_passages + 1)
    if len(counts) > max_passages:
        raise ValueError(
            f"there are more languages than max_passages, which is {max_passages}"
        )
    quota = max_passages // max(len(counts), 1)
    counts_df = broadcast(
        literal_table(train_df.sparkSession, counts, "lang string, n_docs bigint")
    )
    sampled_df = train_df.join(counts_df, "lang").filter(
        hash_uniform("doc_id", "text") * col("n_docs") < 2 * quota
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages_df = sampled_df.select("lang", explode(chunks).alias("passage"))
    distinct_df = passages_df.filter(col("passage").rlike(_LETTER_PATTERN)).distinct()
    selected_df = top_k(distinct_df, ["lang"], ["xxhash64(passage)", "passage"], quota)
    samples = defaultdict(list)
    for lang, passage, _ in sorted(selected_df.collect()):
        samples[lang].append(passage)
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a `score` in [0, 1] and `bits_per_char` for each row.

    The prediction depends only on the full `text`. The score is the predicted language's softmax
    probability, and ties are broken alphabetically. Null texts and texts without letters get `und`
    with score 0, as does every text if the model has no languages. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select("doc_id", "text")
    return with_derived_columns(
        texts_df, "text", _PREDICTION_SCHEMA, model.predict
    ).drop("text")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that `identify_languages` assigns to one of `languages` with at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all languages in the model. If it is
    omitted and the model has no languages, every text that contains a letter is kept.
    """
    if languages is None and not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    allowed_langs = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored_df = with_derived_columns(
        wrap_document(docs), "document.text", _PREDICTION_SCHEMA, model.predict
    )
    is_accepted = col("lang_pred").isin(sorted(allowed_langs)) & (
        col("score") >= min_score
    )
    return unwrap_document(scored_df.filter(is_accepted))
