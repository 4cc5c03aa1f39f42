"""SpotSigs document fingerprints, in built-in expressions only.

See Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). Common words are frequent in prose and rare in menus and advertisements, so
the content words that follow them make signatures of what a page really says.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

# Frequent articles, auxiliaries, conjunctions and prepositions, by language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

# Keeps a similarity that lies exactly on a threshold from being pruned by rounding.
ROUNDING_TOLERANCE = 1e-9


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row; inlined into a lambda it would be once per element."""
    return transform(array(value), use)[0]


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """A signature is an anchor and `chain_length` content words after it, `distance` apart.

    Chains skip the `anchors`, and stop short at the end of the text. The start of the text is an
    anchor too. If none of the `anchors` is followed by a content word, as in lists, code and other
    languages, a chain starts at every word. In other texts the signatures are sparse: the words
    between one chain's end and the next anchor enter none, until `max_gap` words have gone by
    without an anchor. From there on each word serves as one.
    """

    anchors: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    chain_length: int = 3
    distance: int = 1
    max_gap: int = 24

    def signatures(self, text: Column) -> Column:
        """The sorted set of a text's hashed signatures, which is never empty.

        Words are runs of letters, marks and digits, in lower case. A text without content words,
        null and empty ones included, has one signature: the hash of all of it.
        """
        text = coalesce(text, lit(""))
        words = array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")

        def as_set(chains: Column) -> Column:
            distinct = sort_array(array_distinct(chains))
            return when(F.size(chains) > 0, distinct).otherwise(array(xxhash64(text)))

        return _evaluate_once(_evaluate_once(words, self._chains), as_set)

    def _chains(self, words: Column) -> Column:
        def place_if_content(word: Column, place: Column) -> Column:
            return when(~word.isin(sorted(self.anchors)), place)

        def chains(content: Column) -> Column:
            last = F.size(content) - 1
            unanchored = get(content, last) == last

            def chain(place: Column, nth: Column) -> Column:
                after_anchor = ~get(content, nth - 1).eqNullSafe(place - 1)
                in_gap = get(content, nth - self.max_gap) == place - self.max_gap
                links = (
                    get(content, nth + k * self.distance)
                    for k in range(self.chain_length)
                )
                parts = [get(words, link) for link in (place - 1, *links)]
                return when(after_anchor | in_gap | unanchored, xxhash64(*parts))

            return array_compact(transform(content, chain))

        return _evaluate_once(array_compact(transform(words, place_if_content)), chains)


def fingerprint(signatures: Column) -> Column:
    """32 hexadecimal digits that stand for a set of signatures."""
    return md5(signatures.cast("string"))


def length_class(size: Column, threshold: float) -> Column:
    """The partition of sets by size. Sets as alike as `threshold` are at most one class apart."""
    if threshold <= 0:
        return lit(0)
    return floor(log(size) / (ROUNDING_TOLERANCE - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 if their sizes rule `threshold` out.

    Pruned sets are not intersected. With the default threshold every similarity is exact.
    """
    sizes = F.size(left), F.size(right)
    apart = length_class(sizes[0], threshold) - length_class(sizes[1], threshold)
    feasible = (F.abs(apart) <= 1) & (least(*sizes) / greatest(*sizes) >= threshold)
    shared = F.size(array_intersect(left, right))
    similarity = _evaluate_once(shared, lambda n: n / (sizes[0] + sizes[1] - n))
    return when(feasible, similarity).otherwise(0.0)
