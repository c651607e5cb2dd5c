"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary, which is simply sample text in that language. A document is split
into chunks that are compressed independently, so its end carries as much weight as its start, and the sizes are summed.
Dictionaries are bounded in size by the training parameters and serialized with each task. Prediction needs no shuffle.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_substr,
    row_number,
    substr,
    when,
    xxhash64,
)

from lakewright.functions.numbers import nested_literal
from lakewright.llm.batches import chunked_udf, decoded
from lakewright.llm.columns import text_bytes, with_derived_columns

UNDETERMINED = "und"
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 400
MAX_LANGUAGES = 250
SLICE_BYTES = 4096
# Zstandard leaves a chunk uncompressed if the savings are too small, so all languages would tie. Padding prevents this.
PADDING = bytes(64)
COMPRESSION_LEVEL = 6
MIN_MARGIN = 0.02

LETTER_PATTERN = regex.compile(r"\p{L}")
LETTER_TRANSLATION_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
PREDICTION_TYPE = pa.struct(
    [("best_language", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


def _normalize_letters(text: str) -> bytes:
    """Case-fold text and strip ASCII digits, punctuation and extra whitespace, which carry no language signal."""
    return b" " + b" ".join(
        text.casefold().encode().translate(LETTER_TRANSLATION_TABLE).split()
    )


def _sample_snippet(text: Column, chars: int) -> Column:
    """Extract up to `chars` characters, starting at a letter chosen by the text's hash. Null if it has no letters."""
    snippet_pattern = lit(rf"(?s)\p{{L}}.{{0,{chars - 1}}}")
    offset = pmod(xxhash64(text), greatest(length(text) - chars, lit(0)) + 1)
    return coalesce(
        regexp_substr(substr(text, offset + 1), snippet_pattern),
        regexp_substr(text, snippet_pattern),
    )


def train_dictionaries(
    labeled_df: DataFrame,
    texts: int = SAMPLE_TEXTS,
    chars: int = SAMPLE_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build one dictionary per `lang` from up to `texts` hash-sampled snippets of at most `chars` characters.

    Rows with a null language or no letters are ignored, and snippets are deduplicated. Raises ValueError if there are
    more than `max_languages` languages.
    """
    snippets_df = labeled_df.select(
        "lang", _sample_snippet(col("text"), chars).alias("snippet")
    ).dropna()
    counts = dict(
        snippets_df.groupBy("lang")
        .agg(approx_count_distinct("snippet"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    # Downsample during the scan so that only about twice the sample size is shuffled.
    sample_rates = nested_literal(
        {lang: 2 * texts / count for lang, count in counts.items()},
        "map<string, double>",
    )
    sample_key = xxhash64("snippet") / 2.0**64 + 0.5
    sampled_df = snippets_df.filter(sample_key <= sample_rates[col("lang")]).distinct()
    ranked_df = sampled_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(sample_key, "snippet")),
    )
    dictionaries = {}
    for lang, text, _ in sorted(ranked_df.filter(col("rank") <= texts).collect()):
        dictionaries[lang] = dictionaries.get(lang, b"") + _normalize_letters(text)
    return dictionaries


class _LanguageClassifier:
    """Classifies texts using one compressor per language, reused for the whole task."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL, min_match=4, hash_log=17, chain_log=17
        )
        self.compressors = {}
        for language, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self.compressors[language] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

    def guess(self, text: str) -> tuple[str, float, float]:
        if not self.compressors or not LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0, 0.0
        data = _normalize_letters(text) + b" "
        chunks = [
            data[start : start + SLICE_BYTES] + PADDING
            for start in range(0, len(data), SLICE_BYTES)
        ]
        (best_size, best_language), *others = sorted(
            (sum(map(len, map(compressor.compress, chunks))), language)
            for language, compressor in self.compressors.items()
        )
        # Each additional compressed byte halves a language's odds.
        score = 1 / (1 + sum(math.ldexp(1, best_size - size) for size, _ in others))
        return best_language, score, 1 - best_size / others[0][0] if others else 1.0

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.guess, decoded(texts)), PREDICTION_TYPE)


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `best_language`, its `score` from 0 to 1, its `margin`, and the final `language` label.

    The margin is the relative reduction in compressed size over the runner-up. Below `min_margin` the prediction is
    rejected and `language` is "und". Ties go to the language that sorts first. If the text is null or has no letters,
    or there are no dictionaries, both languages are "und" and both metrics are 0. Reads only `text`, for every row.
    Long texts are not truncated, empty input gives empty output, and existing columns of the same name are overwritten.
    """
    predict_udf = chunked_udf(
        lambda: _LanguageClassifier(dictionaries),
        "best_language string, score double, margin double",
    )

    def build_columns(prediction: Column) -> dict[str, Column]:
        language = when(
            prediction["margin"] >= min_margin, prediction["best_language"]
        ).otherwise(UNDETERMINED)
        return {
            "language": language,
            **{name: prediction[name] for name in PREDICTION_TYPE.names},
        }

    return with_derived_columns(docs, predict_udf(text_bytes()), build_columns)
