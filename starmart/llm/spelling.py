"""Grouping spelling variants: rare words one letter away from a frequent one.

Near words are found with partition-and-enumerate signatures. A word's letters
are a multiset; one replaced letter changes two entries of it, one added letter
changes one. So when the alphabet is dealt into ``PARTS`` parts, two words that
differ in one letter have the same sorted letters once the right two parts (or
one) are struck out. Each word gets one signature for every choice of parts,
joined with the half of the word that the difference leaves alone. Equal
signatures are joined and the pairs are verified.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
WORD = "[A-Za-zÀ-ÿ]+"
PARTS = 4
SHORTEST = 6
FEWEST = 5
#: A variant's standard form is at least so many times as frequent.
RATIO = 5


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts; only A-Z are lower-cased, null texts have no words."""
    raw = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    # Counting before lower-casing leaves far fewer words to convert.
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", LETTERS[:26]).alias("word")
    return raw.groupBy("word").agg(F.count("*").alias("n")).groupBy(lower).agg(F.sum("n").alias("n"))


def _signatures(struck: int, longer: Column) -> Column:
    """Signatures of a word with every choice of ``struck`` parts of the alphabet left out.

    ``longer`` is the length of the longer word of a pair. The difference lies
    either behind the first half of that word or before the rest.
    """
    parts = [LETTERS[k::PARTS] for k in range(PARTS)]
    half = F.floor(longer / 2).cast("int")
    halves = (F.left("word", half), F.right("word", (longer - half).cast("int")))
    return F.explode(F.array(*[
        F.xxhash64(F.lit(side), longer, kept_half, F.lit(str(choice)), F.translate("sorted", "".join(parts[k] for k in choice), ""))
        for choice in combinations(range(PARTS), struck)
        for side, kept_half in enumerate(halves)
    ]))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` (word, n) that one inserted, deleted or replaced letter turns into another.

    Columns word, n, other, other_n; each pair is there once.
    """
    size = F.char_length("word")
    letters = words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("sorted"))

    def signed(struck: int, longer: Column, word: str, n: str) -> DataFrame:
        return letters.select(_signatures(struck, longer).alias("signature"), F.col("word").alias(word), F.col("n").alias(n))

    # Both sides are shuffled: the signatures take many times the room of the stored words, by whose size Spark would choose a broadcast.
    replaced = signed(2, size, "word", "n").hint("merge").join(signed(2, size, "other", "other_n"), "signature").where("word < other")
    added = signed(1, size + 1, "word", "n").hint("merge").join(signed(1, size, "other", "other_n"), "signature")
    return replaced.unionAll(added).where(F.levenshtein("word", "other", 1) == 1).drop("signature").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where each ``word`` of ``forms`` ends when forms are followed, as ``root``.

    Every form is more frequent than its word, so there are no circles, and
    each pass doubles the steps taken.
    """
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(
            reached.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def group_variants(docs: DataFrame) -> DataFrame:
    """Every frequent enough word of ``docs.text`` with its standard form.

    Columns word, form, root, n, n_near, form_n. Words have at least
    ``SHORTEST`` letters and ``FEWEST`` occurrences. ``form`` is the most
    frequent near word (ties: first by code point) if it occurs ``RATIO`` times
    as often, else null; ``root`` is the end of the chain of forms, the word
    itself without one. Null, empty and missing texts add no words; repeated
    rows count each time; other columns are not read.
    """
    words = materialize(count_words(docs).where((F.char_length("word") >= SHORTEST) & (F.col("n") >= FEWEST)), "words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    accepted = -F.col("best.order") >= RATIO * F.col("n")
    found = materialize(
        words.join(best, "word", "left").select(
            "word", F.when(accepted, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
