"""Build a lexicon of each language's most frequent words, counted over all labelled texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.batches import iter_slices
from runsheet.llm.corpus import stored
from runsheet.llm.word_features import Lexicon, split_words

MAX_INVERSE_FREQUENCY = 10_000
MIN_COUNT = 3
SLICE_BYTES = 8 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), SLICE_BYTES
            ):
                words = split_words(texts)
                counts = np.bincount(words.indices, minlength=len(words.distinct))
                columns = [pa.repeat(lang, len(counts)), words.distinct, counts]
                yield pa.record_batch(columns, ["lang", "word", "count"])


def build_lexicon(labelled_df: DataFrame) -> Lexicon:
    """Build a lexicon of frequent words from non-null ``lang, text`` rows.

    A word needs at least ``MIN_COUNT`` occurrences and a relative frequency of at least
    ``1 / MAX_INVERSE_FREQUENCY`` in its language. At most ``MAX_INVERSE_FREQUENCY`` words per
    language can qualify, which bounds the data collected to the driver.
    """
    partial_counts_df = labelled_df.mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    counts_df = stored(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    threshold = F.greatest(
        F.sum("count") / MAX_INVERSE_FREQUENCY, F.lit(MIN_COUNT)
    ).alias("least")
    thresholds_df = stored(counts_df.groupBy("lang").agg(threshold))
    frequent_df = counts_df.join(thresholds_df, "lang").filter("count >= least")
    langs_by_word = defaultdict(tuple)
    for word, lang in sorted(frequent_df.select("word", "lang").collect()):
        langs_by_word[word] += (lang,)
    class_ids = {
        languages: i
        for i, languages in enumerate(sorted(set(langs_by_word.values())), 1)
    }
    classes = np.array(
        [class_ids[languages] for languages in langs_by_word.values()], np.uint64
    )
    return Lexicon(pa.array(list(langs_by_word), pa.string()), classes)
