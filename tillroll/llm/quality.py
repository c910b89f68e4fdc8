"""Quality rules: fixed base rules, then robust multivariate outliers.

Each document gets a vector of transformed statistics. For every language and
source, the minimum-covariance-determinant estimate finds the centre and the
covariance of the half to three quarters of documents that lie closest
together, so junk cannot hide by stretching the estimate. Documents whose
Mahalanobis distance from that centre is beyond a chi-squared quantile are
rejected.

A source with few documents in a language is judged by the estimate for the
language over all sources. A language that has few documents altogether gives
no estimate; its documents need to pass the base rules only.

All of it is built from Spark expressions. The texts are read once, into a
small table of statistics; the estimation steps are sums per group over that
table, with map-side partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import BLANKS, packed, stored, unpacked

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

CORE_SHARE = 0.75
# Random subsets that the search for a core starts from, about how many documents
# each holds, and the relative fall of the determinant that ends a search.
DRAWS = 2
DRAWN = 20
SETTLED = 1e-3
FALSE_REJECTS = 1e-6
# The fewest documents that give an estimate.
MIN_GROUP = 100

# Transformed statistics and the least spread that is assumed between good
# documents. Often none of a group's core has a symbol or a repeat, and the
# estimated covariance alone would reject the first one. Word lengths and
# symbols spread this much by chance in texts of ``MIN_WORDS`` words.
TOLERANCES = {
    "word_length": 0.1,
    "symbol_share": 0.05,
    "repeat_share": 0.05,
    "duplicate_line_share": 0.1,
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the list, the first included.

    Windows are compared by hash. Only a list that has a repeated window is
    sorted, so the usual document costs one pass.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(p, lambda x, j: x["h"].eqNullSafe(F.get(p, j - 1)["h"]) | x["h"].eqNullSafe(F.get(p, j + 1)["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        steps = let(starts, lambda s: F.transform(s, lambda at, j: F.least(F.lit(size), F.get(s, j + 1) - at)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.when(
        F.size(words) >= size,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and the counts of every whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``
    (words in 5-word windows found twice or more). A missing text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = documents.select(*keep, F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"), let(
        split_words(F.col("text")),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    ).alias("by_word"), let(
        lines, lambda found: F.struct(F.size(found).alias("n_lines"), F.size(F.array_distinct(found)).alias("n_unlike"))
    ).alias("by_line"))
    return rows.select(
        *keep,
        F.col("by_word.n_words").cast("bigint").alias("n_words"),
        F.col("by_word.word_chars").cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        F.col("by_line.n_lines").cast("bigint").alias("n_lines"),
        (F.col("by_line.n_lines") - F.col("by_line.n_unlike")).cast("bigint").alias("n_dup_lines"),
        F.col("by_word.n_repeat_words").cast("bigint").alias("n_repeat_words"),
    )


def base_failed(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """True for documents with few words, or with many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)


def statistic_vector() -> dict[str, Column]:
    """The transformed statistics, by name as in ``TOLERANCES``.

    Shares are pulled to 0 by ten words or lines, as short texts show extreme
    shares by chance; square roots and the logarithm even out the spread.
    """
    words, lines = F.col("n_words"), F.col("n_lines")
    return {
        "word_length": F.log((F.col("word_chars") + 50) / (words + 10)),
        "symbol_share": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 50)),
        "repeat_share": F.sqrt(F.col("n_repeat_words") / (words + 10)),
        "duplicate_line_share": F.sqrt(F.col("n_dup_lines") / (lines + 10)),
    }


def least_variances() -> list[Column]:
    """The least variance of each statistic for a document of this length, in the order of ``TOLERANCES``.

    The square root of a count varies by a quarter through chance, whatever
    its mean. One window that occurs twice counts as twice its words. So a
    short text may hold a repeat that is no chance in a long one's share.
    """
    chance = {
        "repeat_share": 2 * WINDOW_WORDS / (4 * (F.col("n_words") + 10)),
        "duplicate_line_share": 1 / (4 * (F.col("n_lines") + 10)),
    }
    return [F.greatest(F.lit(least**2), chance.get(name, F.lit(0.0))) for name, least in TOLERANCES.items()]


def chi_squared_share(x: float, dimensions: int) -> float:
    """The share of a chi-squared distribution below ``x`` (series of the lower incomplete gamma function)."""
    a, x = dimensions / 2, x / 2
    term = total = 1 / a
    n = a
    while term > total * 1e-16:
        n += 1
        term *= x / n
        total += term
    return min(1.0, total * math.exp(a * math.log(x) - x - math.lgamma(a))) if x else 0.0


def chi_squared_quantile(share: float, dimensions: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared_share(middle, dimensions) < share else (low, middle)
    return high


def squared_distances(rows: DataFrame, names: list[str], estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance under the group's centre and covariance.

    The least variances for the document's length are added to the covariance,
    which is then factored (Cholesky) to solve the document's vector.
    """
    size = range(len(names))
    solved = factored(rows.join(estimates, rows["group"] == F.col("of_group")), least_variances())
    for i in size:
        rest = F.col(names[i]) - F.col(f"mean_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        solved = solved.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in size), F.lit(0.0))
    return solved.select(*rows.columns, distance.alias("distance"))


def factored(rows: DataFrame, least: list[Column]) -> DataFrame:
    """``rows`` with the triangular factor ``l_i_j`` of the covariance ``cov_i_j`` plus the ``least`` variances."""
    for i in range(len(least)):
        for j in range(i + 1):
            whole = F.col(f"cov_{i}_{j}") + (least[i] if i == j else 0.0)
            rest = whole - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            rows = rows.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return rows


def ready(estimates: DataFrame, size: int) -> DataFrame:
    """``estimates`` with what distances need, stored.

    ``w_i_j`` is the inverse of the covariance's triangular factor, and
    ``determinant`` is the covariance's. A fixed spread is added to each
    variance, as often none of a group's core has a symbol or a repeat. It does
    not change that each new core lowers the determinant or leaves it.
    """
    given = estimates.columns
    found = factored(estimates, [F.lit(least**2) for least in TOLERANCES.values()])
    for i in range(size):
        for j in range(i + 1):
            above = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            found = found.withColumn(f"w_{i}_{j}", above / F.col(f"l_{i}_{i}"))
    lengths = reduce(Column.__mul__, [F.col(f"l_{i}_{i}") for i in range(size)])
    inverse = [f"w_{i}_{j}" for i in range(size) for j in range(i + 1)]
    return stored(found.select(*given, *inverse, (lengths * lengths).alias("determinant")), "quality-estimates")


def estimate(core: DataFrame, names: list[str]) -> DataFrame:
    """Per group and start, the centre ``mean_i`` and the covariance ``cov_i_j`` of ``core``."""
    return core.groupBy(F.col("group").alias("of_group"), "start").agg(
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)],
    )


def nearest(rows: DataFrame, names: list[str], estimates: DataFrame) -> DataFrame:
    """Per estimate, the ``CORE_SHARE`` of its group's documents that lie nearest to it."""
    away = [F.col(name) - F.col(f"mean_{i}") for i, name in enumerate(names)]
    solved = [sum((F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    distance = sum((y * y for y in solved), F.lit(0.0))
    placed = rows.join(estimates, F.col("of_group") == F.col("group")).select("group", "start", *names, distance.alias("away"))
    edges = placed.groupBy(F.col("group").alias("edge_group"), F.col("start").alias("edge_start")).agg(
        F.percentile_approx("away", CORE_SHARE).alias("edge")
    )
    edges = stored(edges, "quality-edges")
    same = (F.col("edge_group") == F.col("group")) & (F.col("edge_start") == F.col("start"))
    return placed.join(edges, same).where("away <= edge").select("group", "start", *names)


def first_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Where the search for each group's core starts: at its medians, and at ``DRAWS`` small random subsets."""
    size = range(len(names))
    centres = rows.groupBy(F.col("group").alias("of_group")).agg(
        *[F.percentile_approx(name, 0.5).alias(f"mean_{i}") for i, name in enumerate(names)], F.count(F.lit(1)).alias("members")
    )
    centres = stored(centres, "quality-medians")
    no_spread = [F.lit(0.0).alias(f"cov_{i}_{j}") for i in size for j in range(i + 1)]
    middle = centres.select("of_group", F.lit(0).alias("start"), *[f"mean_{i}" for i in size], *no_spread)
    draws = F.array_compact(
        F.array(*[F.when(F.pmod(F.xxhash64("doc_id", F.lit(k)), F.ceil(F.col("members") / DRAWN)) == 0, k) for k in range(1, DRAWS + 1)])
    )
    drawn = rows.join(centres.select("of_group", "members"), F.col("of_group") == F.col("group")).select("group", *names, F.explode(draws).alias("start"))
    return ready(middle.unionByName(estimate(drawn, names)), len(names))


def least_determinants(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per group, the centre and covariance of the core with the smallest covariance determinant that was found.

    From each start, the documents nearest to an estimate give the next one,
    until the determinant settles.
    """
    going = ready(estimate(nearest(rows, names, first_estimates(rows, names)), names), len(names))
    found = [going]
    while not going.isEmpty():
        before = going.select(F.col("of_group").alias("group_before"), F.col("start").alias("start_before"), F.col("determinant").alias("before"))
        following = ready(estimate(nearest(rows, names, going), names), len(names))
        same = (F.col("group_before") == F.col("of_group")) & (F.col("start_before") == F.col("start"))
        going = stored(following.join(before, same).where(F.col("determinant") < F.col("before") * (1 - SETTLED)).select(*going.columns), "quality-estimates")
        found.append(going)
    kept = [name for name in going.columns if name.startswith(("mean_", "cov_"))]
    best = reduce(DataFrame.unionByName, found).groupBy("of_group").agg(F.min_by(F.struct(*kept), "determinant").alias("best"))
    # The core is narrower than the whole of the good documents.
    inflate = CORE_SHARE / chi_squared_share(chi_squared_quantile(CORE_SHARE, len(names)), len(names) + 2)
    final = [(F.col(f"best.{name}") * (inflate if name.startswith("cov_") else 1.0)).alias(name) for name in kept]
    return stored(best.select("of_group", *final), "quality-estimates")


def estimate_groups(statistics: DataFrame, min_group: int) -> DataFrame:
    """Per ``of_lang`` and ``of_source``: the ``groups`` whose estimates its documents enter, as structs.

    ``judges`` marks the one group that judges them: their language and source
    where these have ``min_group`` documents, or else their language over all
    sources. It is missing where the language has fewer.
    """
    by_source = statistics.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("members"))
    by_lang = by_source.groupBy(F.col("lang").alias("whole_lang")).agg(
        F.sum("members").alias("lang_members"), F.min("members").alias("fewest")
    )
    enough = F.col("members") >= min_group
    own = F.struct(F.xxhash64(F.lit(1), F.col("lang").isNull(), "lang", F.col("source").isNull(), "source").alias("group"), F.lit(True).alias("judges"))
    whole = F.struct(F.xxhash64(F.lit(2), F.col("lang").isNull(), "lang").alias("group"), (~enough).alias("judges"))
    asked = (F.col("fewest") < min_group) & (F.col("lang_members") >= min_group)
    return by_source.join(by_lang, F.col("whole_lang").eqNullSafe(F.col("lang"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        F.array_compact(F.array(F.when(enough, own), F.when(asked, whole))).alias("groups"),
    )


def outlier_distances(statistics: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """``statistics`` with ``distance``, the squared robust distance within its language and source.

    Sources with fewer than ``min_group`` documents in a language are measured
    within the language; ``distance`` is NULL where that has fewer, too.
    """
    vector = statistic_vector()
    names = list(vector)
    groups = stored(estimate_groups(statistics, min_group), "quality-groups")
    grouped = statistics.join(groups, F.col("of_lang").eqNullSafe(F.col("lang")) & F.col("of_source").eqNullSafe(F.col("source")))
    alone = grouped.where(~F.exists("groups", lambda g: g["judges"])).select(*statistics.columns, F.lit(None).cast("double").alias("distance"))
    rows = grouped.select(*statistics.columns, F.inline("groups"), *[value.alias(name) for name, value in vector.items()])
    rows = stored(rows, "quality-vectors")
    placed = squared_distances(rows.where("judges"), names, least_determinants(rows, names))
    return placed.select(*statistics.columns, "distance").unionByName(alone)


def judge_documents(documents: DataFrame, false_rejects: float = FALSE_REJECTS) -> DataFrame:
    """Per document: its id, language, source and counts, ``base_failed``, ``distance`` and ``kept``.

    Documents that fail a base rule take no part in the estimates. Those of a
    language with too few documents for an estimate have no ``distance`` and
    are kept if they pass the base rules. A missing language or
    source is a group like any other. Rows that repeat a document are judged
    alike, and an empty table gives an empty table.
    """
    counts = stored(text_statistics(documents, "doc_id", "lang", "source"), "quality-statistics")
    counts = counts.withColumn("base_failed", base_failed())
    cutoff = chi_squared_quantile(1 - false_rejects, len(TOLERANCES))
    passed = outlier_distances(counts.where(~F.col("base_failed")))
    failed = counts.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))


def keep_good_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that pass; a repeated id goes if any of its rows is rejected."""
    rejected = judge_documents(documents, **options).where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id")).distinct()
    rows = packed(documents, F.col("doc_id"))
    return unpacked(rows.join(rejected, F.col("rejected_id").eqNullSafe(F.col("doc_id")), "left_anti"), documents.columns)
