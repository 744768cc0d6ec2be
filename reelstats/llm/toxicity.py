"""Toxicity of texts by two class-conditional Kneser-Ney models.

Both models spell words letter by letter, given the five letters before.  Each discounts
its own class's counts and gives what is left to shared backoff counts, which come from all
texts.  Where a class has seen too little to differ, both models therefore say the same,
and rare expressions do not count.  A text's score sums by how much more than MARGIN the
log-likelihoods of its words differ, divided by its number of words.

Words are counted in a table, and letters with those before them in another.  Both hold
every one that occurs, so different contexts never share counts however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

CLASSES = ("ordinary", "toxic", "unlabelled")
DISCOUNT = 0.75
MARGIN = 2.0  # a word counts by how much more than this its log-likelihoods differ
CALIBRATION = 4  # the fold of labelled texts that sets the threshold, of FOLDS
FOLDS = 5
LABELLED = 1_000_000  # labelled texts that the models learn from at most; 16 MB on each executor
SENT = 2_000_000  # rows of a table that is sent to all executors, about 130 MB; larger ones shuffle
WORD = r"[\p{L}\p{N}_]+"


def looked_up(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast if its size allows that."""
    return F.broadcast(table) if table.count() <= SENT else table


def spelled(words: DataFrame) -> DataFrame:
    """``words`` with a row for each letter, the end included: ``gram`` ends with the letter."""
    # Neither ^ nor $ occurs in a word.
    padded = F.concat(F.lit("^^^^^"), "word", F.lit("$"))
    ends = F.sequence(F.lit(1), F.length("word") + 1)
    return words.withColumn("gram", F.explode(F.transform(ends, lambda i: F.substring(padded, i, F.lit(6)))))


def smoothed(seen: str, context: Window, backoff: Column) -> Column:
    """Discounted shares of ``seen`` within a context, with what is left given to ``backoff``."""
    total = F.sum(seen).over(context)
    varied = F.count_if(F.col(seen) > 0).over(context)
    kept = F.greatest(F.col(seen) - DISCOUNT, F.lit(0.0)) + DISCOUNT * varied * backoff
    return F.when(total > 0, kept / F.greatest(total, F.lit(1))).otherwise(backoff)


def log_ratios(vocabulary: DataFrame) -> DataFrame:
    """What each ``gram`` adds to the toxic log-likelihood less the ordinary one, if anything.

    ``vocabulary`` has each ``word`` and how often it occurs in the texts of each class.
    """
    grams = stored(
        spelled(vocabulary).groupBy("gram").agg(*(F.sum(name).alias(name) for name in CLASSES)),
        "toxicity-grams",
    )
    # Of each two letters before and next letter: how many longer contexts they were seen in.
    ending = F.substring("gram", 4, 3).alias("ending")
    kinds = grams.groupBy(ending).agg(F.count("*").alias("kinds"))
    letter = F.substring("ending", 3, 1).alias("letter")
    letters = kinds.groupBy(letter).agg(F.sum("kinds").alias("all")).checkpoint()
    size, total = letters.agg(F.count("*"), F.coalesce(F.sum("all"), F.lit(0))).first()
    overall = (F.col("all") + 1) / F.lit(float(max(1, total + size)))
    near = Window.partitionBy(F.substring("ending", 1, 2))
    shared = stored(
        kinds.withColumn("letter", letter)
        .join(letters, "letter")
        .select("ending", smoothed("kinds", near, overall).alias("shared")),
        "toxicity-backoff",
    )
    context = Window.partitionBy(F.substring("gram", 1, 5))
    toxic, ordinary = (smoothed(name, context, F.col("shared")) for name in ("toxic", "ordinary"))
    ratios = (
        grams.withColumn("ending", ending)
        .join(shared, "ending")
        .select("gram", F.log(toxic / ordinary).alias("ratio"))
        .where("ratio <> 0")
    )
    return stored(ratios, "toxicity-ratios")


def telling_words(vocabulary: DataFrame) -> DataFrame:
    """Each ``word`` that is likelier in toxic texts by more than MARGIN, and its ``worth``."""
    worth = F.sum("ratio") - MARGIN
    found = (
        spelled(vocabulary.select("word"))
        .join(looked_up(log_ratios(vocabulary)), "gram")
        .groupBy("word")
        .agg(worth.alias("worth"))
        .where("worth > 0")
    )
    return stored(found, "toxicity-words")


def threshold(counted: list[tuple[float, int, int]]) -> float:
    """The evidence above which calling texts toxic errs least.

    ``counted`` are (evidence, toxic, texts); between equally good ones the middle is taken.
    """
    ordered = sorted(counted)
    errors = sum(texts - toxic for _, toxic, texts in ordered)
    best, at = [], errors + 1
    for (value, toxic, texts), (following, *_) in zip(ordered, [*ordered[1:], (None,)]):
        errors += 2 * toxic - texts
        if errors < at:
            best, at = [], errors
        if errors == at:
            best.append(value if following is None else (value + following) / 2)
    return best[len(best) // 2] if best else 1.0


def fold(id_col: str) -> Column:
    """The fold of a row, by its id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``id_col``, ``held_out`` and ``score`` from 0 to 1 of every whole text; toxic from 0.5.

    Columns named by ``keep`` follow.

    ``labels`` give 0 or 1 for some ids; of more than LABELLED, those first in a seeded order
    count.  Labels of fold 0 are never used; fold CALIBRATION sets the threshold and the others
    train the two models.  Backoff counts come from all texts.  Null and empty texts score 0, and
    so does everything if no label is usable.  One row per input row; a label that is restated
    as 1 counts as 1.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    known = known.where("label in (0, 1)").withColumn("fold", fold("id")).where("fold > 0")
    known = stored(known.orderBy(F.xxhash64("id"), "id").limit(LABELLED), "toxicity-labels")
    words = F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), 0)
    texts = docs.select(F.col(id_col).alias("id"), words.alias("words"), *keep)
    label = F.coalesce("label", F.lit(2))
    vocabulary = stored(
        texts.join(F.broadcast(known.where(F.col("fold") != CALIBRATION)), "id", "left")
        .select(F.explode("words").alias("word"), label.alias("class"))
        .groupBy("word")
        .agg(*(F.count_if(F.col("class") == i).alias(name) for i, name in enumerate(CLASSES))),
        "toxicity-vocabulary",
    )
    weighed = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", *keep, F.explode_outer("words").alias("word"))
        .join(looked_up(telling_words(vocabulary)), "word", "left")
        .groupBy("row", "id", *keep)
        .agg((F.coalesce(F.sum("worth"), F.lit(0.0)) / F.count("*")).alias("evidence"))
        .drop("row")
    ).checkpoint()
    # Counted on a logarithmic scale, so that the driver gets about a thousand rows.
    step = F.round(F.log(F.greatest("evidence", F.lit(1e-6))) * 50)
    judged = (
        weighed.join(F.broadcast(known.where(F.col("fold") == CALIBRATION)), "id")
        .groupBy(F.exp(step / 50).alias("evidence"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .collect()
    )
    middle = threshold([tuple(row) for row in judged])
    return weighed.select(
        F.col("id").alias(id_col),
        (fold("id") == 0).alias("held_out"),
        (F.col("evidence") / (F.col("evidence") + F.lit(middle))).alias("score"),
        *keep,
    )
