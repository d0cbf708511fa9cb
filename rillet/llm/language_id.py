"""Language identification by compression.

A text is encoded once per language with a Zstandard dictionary made of raw
sample text in that language.  The dictionary of its own language shares the most
strings with it, so that encoding is the smallest.  When the two smallest are
nearly equal the call is unsure, and the prediction is marked as rejected.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# The classifier learns from a bounded sample of rows: this many different texts of each language,
# each of them whole.
SAMPLE_TEXTS = 400

# Bytes of dictionary per language, and the most phrases that are fetched to fill them.
DICTIONARY_BYTES = 65_536
MAX_PHRASES = 4_096

# A phrase is a run of so many words; longer words, as in scripts without spaces, count as several.
PHRASE_WORDS = 3

# Texts are encoded in blocks of this many bytes, so that a long text is still
# compared with the dictionaries and not only with its own beginning.
BLOCK_BYTES = 8_192

# Smallest relative gap between the two best encodings of an accepted text.
MIN_MARGIN = 0.002

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_WORD = re.compile(r"\S{1,12}")


def _letters(text: str) -> bytes:
    """Lower-case words of a text with single spaces, without digits and other signs."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8")


def _phrases(text: str) -> Iterator[str]:
    """Every run of words of a text; the first ones are shorter."""
    starts = deque(maxlen=PHRASE_WORDS)
    for word in _WORD.finditer(text):
        starts.append(word.start())
        yield text[starts[0] : word.end()]


def _held_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phrases of whole texts, a long text in several frames."""
    for batch in batches:
        for lang, text_hash, text in batch.itertuples(index=False):
            for part in batched(_phrases(_letters(text).decode("utf-8")), 50_000):
                yield pd.DataFrame({"phrase": list(set(part))}).assign(lang=lang, hash=text_hash)


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw dictionary of each language: the phrases that most texts of a bounded sample hold.

    Rows with a null text or language teach nothing.  The sample of a language is
    the different texts with the smallest hashes, so it does not depend on the
    order of rows or files, nor on how often a text is repeated.  Sampled texts are
    read whole, and a phrase counts once per text, so a very long one has no more say.
    The most common phrases come last, where they are cheapest to refer to.
    """
    texts = docs.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text")).dropna()
    by_hash = Window.partitionBy("lang").orderBy("hash")
    first = texts.select("lang", "hash").distinct().withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= SAMPLE_TEXTS)
    sample = texts.join(F.broadcast(first.select("lang", "hash")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    held = sample.select("lang", "hash", "text").mapInPandas(_held_phrases, "phrase string, lang string, hash long").distinct()
    common_first = Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("phrase"), "phrase")
    ranked = held.groupBy("lang", "phrase").count().withColumn("nth", F.row_number().over(common_first))
    contents: dict[str, bytes] = {}
    for row in sorted(ranked.where(F.col("nth") <= MAX_PHRASES).collect(), key=lambda r: (r["lang"], r["nth"])):
        longer = row["phrase"].encode("utf-8") + b" " + contents.get(row["lang"], b"")
        if len(longer) <= DICTIONARY_BYTES:
            contents[row["lang"]] = longer
    return contents


class CompressionClassifier:
    """Encodes texts with each language's dictionary and compares the sizes."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        setting = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=15, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self._encoders = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=setting)
            self._encoders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=setting))

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin).

        The score is the share of the best language when each language weighs
        ``2 ** -bits``; the margin is the relative gap to the second best size.
        Equal sizes go to the language that sorts first.  A text without a letter
        is undetermined, with score and margin 0.
        """
        content = _letters(text or "")
        if not any(map(str.isalpha, content.decode("utf-8"))) or not self._encoders:
            return UNDETERMINED, 0.0, 0.0
        blocks = [content[i : i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in self._encoders], float)
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        score = 1.0 / np.exp2(-8.0 * np.minimum(sizes - best, 100.0)).sum()
        margin = 1.0 - best / sizes[order[1]] if len(sizes) > 1 else 1.0
        return self.languages[order[0]], float(score), float(margin)


@lru_cache(maxsize=4)
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> CompressionClassifier:
    return CompressionClassifier(dict(dictionaries))


def predict_language(dictionaries: dict[str, bytes], text: Column, min_margin: float = MIN_MARGIN) -> Column:
    """struct<lang, score, margin, accepted> of a whole text.

    ``accepted`` is false when the margin is below ``min_margin`` or the text has
    no letter (or is null), in which case ``lang`` is ``und``.
    """
    learned = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        classifier = _classifier(learned)
        rows = pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang", "score", "margin"])
        rows["accepted"] = (rows["lang"] != UNDETERMINED) & (rows["margin"] >= min_margin)
        return rows

    return classify(text)
