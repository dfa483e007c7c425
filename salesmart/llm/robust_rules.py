"""Quality rules: plain limits, then robust multivariate outliers for each language and source.

Counts of words, symbols and repetitions are turned into ratios per word. For each pair of language and
source, the minimum covariance determinant (MCD) estimates where typical documents lie: the mean and
covariance of the three quarters of the rows that lie closest together, found by repeating *C-steps*
(measure all distances, keep the nearest, estimate again) from medians on. Junk can't shift such an
estimate. A document far away from it by Mahalanobis distance is rejected.

Everything is DataFrame expressions and grouped aggregates; a source with a large share of all rows is
summed up within each task first.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import exp, factorial, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a group's rows that an estimate rests on.
SUPPORT = 0.75
#: Groups with fewer rows are joined with other small ones.
MIN_ROWS = 200
#: The group of rows whose language has few rows in small groups.
LEFT_OVER = "small"
#: Share of typical documents that may be lost, if the ratios were normally distributed.
TAIL = 1e-9
#: The features, each with a deviation that is never held to be unusual, however alike a group's rows are. Alone,
#: about seven times as much rejects a text: a symbol for every 8 words, or a repeated line for every 23. Good texts
#: repeat phrases too, so repetition has a wide one.
FEATURES = {"word_length": 0.1, "symbols": 0.05, "duplicate_lines": 0.03, "repetition": 0.1}
_NAMES = list(FEATURES)
_SPACE = r"[\x20\x09-\x0D]+"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A null text has no words. Columns of these names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c != text and c not in counts]
    given = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(F.struct(*kept).alias("_row"), given.alias("_text"), F.trim(F.regexp_replace(given, _SPACE, " ")).alias("_plain"))
    words = plain.select(
        "_row", "_text", F.char_length("_plain").alias("_chars"),
        F.when(F.col("_plain") == "", F.array().cast("array<string>")).otherwise(F.split("_plain", " ")).alias("_words"))
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("_words") - 2),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)))).otherwise(F.array().cast("array<bigint>"))
    ready = words.select("_row", "_chars", F.size("_words").alias("_n"), F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).alias("_symbols"),
                         lines.alias("_lines"), windows.alias("_windows"))
    repeated = F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0).otherwise(_covered(F.col("_windows")))
    return ready.select(
        "_row.*",
        F.col("_n").cast("long").alias("n_words"),
        F.when(F.col("_n") == 0, 0).otherwise(F.col("_chars") - F.col("_n") + 1).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in three-word windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
    again = lambda s: F.sort_array(F.transform(
        F.filter(F.transform(s, lambda x, i: F.when(F.coalesce(same(s, i, i - 1), F.lit(False)) | F.coalesce(same(s, i, i + 1), F.lit(False)), x["i"])),
                 lambda i: i.isNotNull()), lambda i: i))
    # Each window adds the words that the next one doesn't begin before.
    added = lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
                                  F.lit(0), lambda total, n: total + n)
    return _let(placed, lambda s: _let(again(s), added))


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-square value of an even number of degrees of freedom exceeds ``x``."""
    return exp(-x / 2) * sum((x / 2) ** k / factorial(k) for k in range(freedom // 2))


def chi_square_limit(tail: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, freedom) > tail else (low, middle)
    return high


def features(counts: DataFrame) -> DataFrame:
    """Add the transformed statistics: the mean word length's logarithm and square roots of shares per word."""
    share = lambda name: F.sqrt(F.col(name) / F.col("n_words"))
    return counts.withColumns({
        "word_length": F.ln(F.col("word_chars") / F.col("n_words")), "symbols": share("n_symbols"),
        "duplicate_lines": share("n_dup_lines"), "repetition": share("n_repeat_words")})


def _grouped(rows: DataFrame) -> DataFrame:
    """Add ``group``: language and source, or a pool of groups with under MIN_ROWS rows.

    Small groups of a language share a pool; pools that are still small become one, LEFT_OVER.
    """
    sizes = rows.groupBy("lang", "source").count()
    small = sizes.where(F.col("count") < MIN_ROWS)
    pools = small.groupBy(F.col("lang").alias("pool_lang")).agg(F.sum("count").alias("pool"))
    key = lambda *parts: F.to_json(F.struct(*parts))
    names = sizes.join(pools, F.col("lang").eqNullSafe(F.col("pool_lang")), "left").select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        F.when(F.col("count") >= MIN_ROWS, key("lang", "source"))
        .when(F.col("pool") >= MIN_ROWS, key(F.lit("small").alias("kind"), "lang")).otherwise(F.lit(LEFT_OVER)).alias("group"))
    return rows.join(names, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))).drop("group_lang", "group_source")


def _estimate(center: dict[str, Column], covariance: dict[tuple[str, str], Column]) -> list[Column]:
    """The center and the inverse Cholesky factor, with which a squared distance is a sum of squares."""
    size = len(_NAMES)
    cov = lambda i, j: covariance[_NAMES[min(i, j)], _NAMES[max(i, j)]] + (F.lit(FEATURES[_NAMES[i]] ** 2) if i == j else F.lit(0.0))
    factor: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = cov(i, j)
            for k in range(j):
                rest = rest - factor[i, k] * factor[j, k]
            factor[i, j] = F.sqrt(rest) if i == j else rest / factor[j, j]
    inverse: dict[tuple[int, int], Column] = {}
    for j in range(size):
        inverse[j, j] = 1 / factor[j, j]
        for i in range(j + 1, size):
            total = F.lit(0.0)
            for k in range(j, i):
                total = total + factor[i, k] * inverse[k, j]
            inverse[i, j] = -total / factor[i, i]
    spread = F.lit(0.0)
    for i in range(size):
        spread = spread + 2 * F.ln(factor[i, i])
    return [*(center[n].alias(f"center_{n}") for n in _NAMES), *(v.alias(f"inverse_{i}_{j}") for (i, j), v in inverse.items()), spread.alias("spread")]


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from its group's estimate, joined to it."""
    away = [F.col(n) - F.col(f"center_{n}") for n in _NAMES]
    total = F.lit(0.0)
    for i in range(len(_NAMES)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"inverse_{i}_{j}") * away[j]
        total = total + part * part
    return total


def estimate_groups(rows: DataFrame, least: int = MIN_ROWS) -> DataFrame:
    """MCD estimates of the features for each ``group``; groups under ``least`` rows have none.

    Medians and distance limits are taken of rounded values, so that an aggregate holds a bounded number
    of different values for each group, whatever its size.
    """
    pairs = list(combinations_with_replacement(_NAMES, 2))
    typical = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), *(F.median(F.round(n, 3)).alias(n) for n in _NAMES)).where(F.col("rows") >= least)
    flat = {p: F.lit(0.0) for p in pairs}
    now = stage(typical.select("group", *_estimate({n: F.col(n) for n in _NAMES}, flat)), "estimates")
    best = inf
    # A subset of normal rows is narrower than all of them; this makes up for it.
    widen = SUPPORT / (1 - chi_square_tail(chi_square_limit(1 - SUPPORT, len(_NAMES)), len(_NAMES) + 2))
    while True:
        measured = rows.join(now, "group").withColumn("near", F.round(F.log1p(_distance()), 3))
        limits = measured.groupBy("group").agg(F.percentile("near", F.lit(SUPPORT)).alias("limit"))
        nearest = measured.select("group", "near", *_NAMES).join(limits, "group").where("near <= limit")
        sums = nearest.groupBy("group").agg(*(F.avg(n).alias(n) for n in _NAMES), *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs))
        now = stage(sums.select("group", *_estimate({n: F.col(n) for n in _NAMES}, {(a, b): widen * F.col(f"{a}_{b}") for a, b in pairs})), "estimates")
        spread = now.agg(F.sum("spread")).first()[0]
        if spread is None or (best < inf and spread > best - 0.01 * max(1.0, abs(best))):
            return now
        best = min(best, spread)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Judge every document: doc_id, the counts of ``text_counts``, base_failed, distance and kept.

    ``base_failed`` marks texts under 50 words or with over half of their words in repeated three-word
    windows; they aren't kept and don't count in estimates. The others are kept unless they are outliers
    among their language and source; null is a language or source like any other. Rows that are too few for
    an estimate of their own, even pooled, are judged by one of all rows. Repeated ids give repeated rows.
    """
    columns = [F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = stage(text_counts(docs.select(*columns)).withColumn("base_failed", failed), "counts")
    grouped = _grouped(features(counts.where(~F.col("base_failed"))))
    estimates = estimate_groups(grouped)
    if 0 < grouped.where(F.col("group") == LEFT_OVER).limit(MIN_ROWS).count() < MIN_ROWS:
        estimates = estimates.union(estimate_groups(grouped.withColumn("group", F.lit(LEFT_OVER)), least=1))
    limit = chi_square_limit(TAIL, len(_NAMES))
    judged = grouped.join(estimates, "group").withColumn("distance", _distance()).withColumn("kept", F.col("distance") <= limit)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    rest = counts.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.select(*names).union(rest.select(*names))


def keep_typical(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Rows without an id stay. Rows that share an id stay or go together: all go if one is rejected.
    """
    rejected = judge(docs, doc_id, text, lang, source).where(~F.col("kept")).select(F.col("doc_id").alias(doc_id))
    return docs.join(rejected, doc_id, "left_anti")
