"""URL verdicts from allow and block rules, and from a character language-model ratio where no rule fits.

Accepted and rejected URLs each get a variable-order Markov model with Witten-Bell smoothing. Both are
folded into one table of weights: the log-likelihood difference of a URL is the sum of the weights of
its short substrings. That table grows with the corpus. The substrings that are asked for most often
are broadcast and the rest are joined by a shuffle, all in built-in functions.

Verdicts that come from rules are a function of the parts of a URL that the rules read. A model that saw those
parts would only learn the rules again, and stretch a rule for one folder over its whole site. So they are
hidden from it, and it may block nothing unless it tells the verdicts apart on hosts that it has not seen.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.frames import (
    unused_column_name,
    salted_lookup_join,
    with_struct_fields,
)
from tallymap.llm.text import ascii_lower, let, text_or_empty
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-6
# How many standard errors must lie between the mean scores of the two verdicts for a model to have skill.
_MIN_SEPARATION = 3


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains, if the URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Substring ``weights`` in favour of blocking, and the line that turns their mean into log odds.

    The ``slope`` is zero if the model has shown no skill. It reads each URL through its ``view``.
    """

    weights: DataFrame
    order: int
    slope: float
    intercept: float
    max_broadcast: int
    view: Callable[[Column], Column]

    def score(self, pages: DataFrame) -> DataFrame:
        """Add each ``url``'s log-likelihood ``ratio`` per character, and its ``block_probability``."""
        url = self.view(text_or_empty("url"))
        found = unused_column_name(pages)
        distinct = pages.groupBy(url.alias("url")).agg(F.count("*").alias("n_rows"))
        ratios = stage_table(
            _compute_url_ratios(distinct, self.weights, self.order, self.max_broadcast),
            "url-ratios",
        )
        ratio = F.col(found)["ratio"]
        probability = 1 / (1 + F.exp(-(self.slope * ratio + self.intercept)))
        joined = salted_lookup_join(
            pages, _digest(url), ratios, found, F.col("page_id")
        )
        return joined.withColumns(
            {"ratio": ratio, "block_probability": probability}
        ).drop(found)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5, **model_options
) -> DataFrame:
    """Add the columns of ``apply_url_rules`` and ``UrlModel.score``, with a ``verdict`` for every page.

    The model learns from all URLs that a rule decides, seen ``without_ruled_parts``. If it has skill, it blocks
    those of the rest whose probability exceeds ``threshold``. Pages need a ``page_id``, which only spreads hot
    URLs over tasks. A null ``url`` is judged as the empty one, one of any length is read whole, and equal URLs get
    equal verdicts. An empty table stays empty, and all other columns pass through.
    """
    ruled = apply_url_rules(pages, rules)
    model = fit_url_model(
        ruled, **{"view": partial(without_ruled_parts, rules=rules), **model_options}
    )
    learned = F.when(
        (F.col("block_probability") > threshold) & (model.slope > 0), BLOCK
    ).otherwise(ALLOW)
    return model.score(ruled).withColumn("verdict", F.coalesce("verdict", learned))


def without_ruled_parts(url: Column, rules: Sequence[UrlRule]) -> Column:
    """The URL less as many last labels of its host, and first folders of its path, as any rule reads.

    Every URL loses the same, or what is left would tell which rule fits.
    """
    labels = max((rule.host.count(".") + 1 for rule in rules), default=0)
    folders = max((rule.path.rstrip("/").count("/") for rule in rules), default=0)
    scheme, host, rest = (
        F.regexp_extract(url, r"(?s)\A(.*?://)([^/?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    subdomain = F.left(
        host, F.length(host) - F.length(F.substring_index(host, ".", -labels))
    )
    hidden = F.concat(
        scheme,
        subdomain,
        F.regexp_replace(rest, rf"\A(?:/[^/?#]*+){{0,{folders}}}", ""),
    )
    return F.when(url.contains("://"), hidden).otherwise(url)


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the name and ``verdict`` of the longest fitting ``rule``, or nulls.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. Of equally long rules, the first listed wins.
    """
    url = text_or_empty("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)

    def decided(parts: Column) -> Column:
        fitting = [
            F.when(
                ((parts["host"] == rule.host) | parts["host"].endswith(f".{rule.host}"))
                & parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        best = F.coalesce(
            *fitting, F.lit(None).cast("struct<rule: string, verdict: string>")
        )
        return let(
            best,
            lambda best: parts.withField("rule", best["rule"]).withField(
                "verdict", best["verdict"]
            ),
        )

    return with_struct_fields(
        pages, let(F.struct(host.alias("host"), path.alias("path")), decided)
    )


def fit_url_model(
    judged: DataFrame,
    order: int = 4,
    min_count: int = 2,
    max_broadcast: int = 200_000,
    view: Callable[[Column], Column] = lambda url: url,
) -> UrlModel:
    """Learn from the ``view`` of each distinct ``url`` with a ``verdict``; one with both verdicts counts as blocked.

    Contexts have up to ``order`` characters. The order varies because substrings seen fewer than
    ``min_count`` times leave their mass to shorter contexts; all others are kept, however many. The
    calibration is fitted on a fifth of the hosts, one for each verdict at least, scored by a model of the
    rest; the final model counts them all. Without skill, the probability is the smoothed share of blocked URLs.

    A broadcast holds at most ``max_broadcast`` substrings. That changes the cost only.
    """
    draw = F.xxhash64(ascii_lower(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)))
    examples = stage_table(
        judged.where(F.col("verdict").isNotNull())
        .groupBy(text_or_empty("url").alias("url"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))
        .select(
            F.xxhash64("url").alias("example"),
            draw.alias("draw"),
            view(F.col("url")).alias("url"),
            "blocked",
        ),
        "url-examples",
    )
    verdicts = examples.groupBy("blocked").agg(F.count("*"), F.min("draw")).collect()
    held_out = (F.col("draw") % _CALIBRATION_FOLDS == 0) | F.col("draw").isin(
        [lowest for _, _, lowest in verdicts]
    )
    examples = examples.withColumn("held_out", held_out).drop("draw")
    counts = stage_table(_count_ngrams(examples, order), "url-grams")
    trial_weights = _weights(counts.where(~F.col("held_out")), order, min_count)
    trial = _compute_url_ratios(
        examples.where("held_out"), trial_weights, order, max_broadcast
    )
    sizes = {blocked: count for blocked, count, _ in verdicts}
    prior = math.log((sizes.get(True, 0) + 1) / (sizes.get(False, 0) + 1))
    slope, midpoint = _fit_calibration(trial)
    return UrlModel(
        _weights(counts, order, min_count),
        order,
        slope,
        prior - slope * midpoint,
        max_broadcast,
        view,
    )


def _fit_calibration(trial: DataFrame) -> tuple[float, float]:
    """The slope and the zero of the log ratio of two normal score distributions with a pooled variance.

    Both are 0 if the distributions could be one.
    """
    moments = trial.groupBy("blocked").agg(
        F.count("*"), F.avg("ratio"), F.var_pop("ratio")
    )
    moments = sorted(moments.collect())
    if len(moments) < 2:
        return 0.0, 0.0
    (_, n_allowed, allowed, allowed_variance), (
        _,
        n_blocked,
        blocked,
        blocked_variance,
    ) = moments
    variance = (n_allowed * allowed_variance + n_blocked * blocked_variance) / (
        n_allowed + n_blocked
    )
    variance = max(variance, _MIN_VARIANCE)
    if blocked - allowed < _MIN_SEPARATION * math.sqrt(
        variance / n_allowed + variance / n_blocked
    ):
        return 0.0, 0.0
    return (blocked - allowed) / variance, (allowed + blocked) / 2


def _char_windows(order: int) -> Column:
    """From each position of the marked URL, the next ``order + 1`` characters or as many as are left."""
    marked = F.concat(
        F.lit(_START), F.regexp_replace("url", f"[{_START}{_END}]", "�"), F.lit(_END)
    )
    return F.explode(
        F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{1,{order + 1}}}))."))
    )


def _with_ngrams(windows: DataFrame) -> DataFrame:
    """Each ``window``'s prefixes. The empty one stands for predicting its first character from no context."""
    lengths = F.sequence(
        F.col("window").startswith(_START).cast("int"), F.length("window")
    )
    return windows.withColumn("gram", F.explode(lengths)).withColumn(
        "gram", F.left("window", "gram")
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    kinds = ["blocked", "held_out"]
    windows = (
        examples.select(*kinds, _char_windows(order).alias("window"))
        .groupBy(*kinds, "window")
        .count()
    )
    return (
        _with_ngrams(windows).groupBy(*kinds, "gram").agg(F.sum("count").alias("count"))
    )


def _weights(counts: DataFrame, order: int, min_count: int) -> DataFrame:
    """What each substring adds to log P(url | blocked) - log P(url | allowed).

    Witten-Bell gives P(c | h) = (n(hc) + escape(h) P(c | h')) / total(h), where h' is h without its
    first character. Its logarithm is that of P(c | h'), plus log(escape / total) for the context h,
    plus log(1 + n(hc) / (escape P(c | h'))) for the substring hc. Unrolled, that is one term per
    substring in each of the two roles.
    """
    gram, count = F.col("gram"), F.col("count")
    # A substring is never rarer than a string that holds it, so all parts of a kept one are kept.
    grams = stage_table(
        counts.groupBy("blocked", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("in_both", F.sum("count").over(Window.partitionBy("gram")))
        .where(F.col("in_both") >= min_count)
        .drop("in_both"),
        "url-model",
    )
    events = grams.where(~gram.isin("", _START)).withColumn(
        "context", F.left(gram, F.length(gram) - 1)
    )
    contexts = (
        events.groupBy("blocked", "context")
        .agg(F.count("*").alias("followers"), F.sum("count").alias("followed"))
        .join(
            grams.withColumnRenamed("gram", "context").hint("merge"),
            ["blocked", "context"],
        )
        .select(
            "blocked",
            "context",
            (F.col("followers") + count - F.col("followed")).alias("escape"),
            (F.col("followers") + count).alias("total"),
        )
    )
    steps = stage_table(
        events.join(contexts.hint("merge"), ["blocked", "context"]), "url-steps"
    )
    alphabet = events.where(F.length(gram) == 1).select("gram").distinct().count() + 1

    escape_term = F.log(F.col("escape") / F.col("total")).alias("term")
    terms = steps.select(
        "blocked", F.col("context").alias("gram"), escape_term
    ).distinct()
    level = steps.where(F.length(gram) == 1).withColumn("shorter", F.lit(1 / alphabet))
    backed_off = F.col("escape") * F.col("shorter")
    # Going length by length, a join key has at most one row for each character of the alphabet.
    for length in range(1, order + 2):
        terms = terms.union(
            level.select("blocked", "gram", F.log1p(count / backed_off))
        )
        below = level.select(
            "blocked",
            gram.alias("suffix"),
            ((count + backed_off) / F.col("total")).alias("shorter"),
        )
        longer = steps.where(F.length(gram) == length + 1).withColumn(
            "suffix", F.substring(gram, 2, length)
        )
        level = longer.join(below.hint("merge"), ["blocked", "suffix"])
    signed = F.when(F.col("blocked"), F.col("term")).otherwise(-F.col("term"))
    return terms.groupBy("gram").agg(F.sum(signed).alias("weight"))


def _compute_url_ratios(
    urls: DataFrame, weights: DataFrame, order: int, max_broadcast: int
) -> DataFrame:
    """Replace each distinct ``url`` by its digest ``key`` and its ``ratio``.

    A URL weighs as much as its windows, and each distinct window as much as its prefixes. The rows of
    both stay short however long the URL is.
    """

    def weigh_grams(grams: DataFrame) -> DataFrame:
        return grams.join(weights.hint("merge"), "gram", "left").fillna({"weight": 0.0})

    def weigh_windows(windows: DataFrame) -> DataFrame:
        return _sum_weights(
            _with_ngrams(stage_table(windows, "url-windows")),
            "gram",
            weigh_grams,
            max_broadcast,
        )

    kept = [*urls.drop("url").columns, "key"]
    windows = (
        urls.withColumns({"key": _digest(F.col("url")), "events": F.length("url") + 1})
        .repartition(shuffle_partitions(urls.sparkSession), *kept)
        .select(*kept, "events", _char_windows(order).alias("window"))
    )
    totals = _sum_weights(windows, "window", weigh_windows, max_broadcast)
    return totals.select(*kept, (F.col("weight") / F.col("events")).alias("ratio"))


def _sum_weights(
    rows: DataFrame,
    part: str,
    weigh: Callable[[DataFrame], DataFrame],
    max_broadcast: int,
) -> DataFrame:
    """By the other columns of ``rows``, sum the ``weight`` that ``weigh`` adds to each distinct ``part``.

    The most frequent parts are broadcast, and summed in the task that holds them. Only the others are
    shuffled, and none of those can have more than one in ``max_broadcast`` of the rows.
    """
    owner = rows.drop(part).columns
    uses = f"{part}_uses"
    weight = F.col("weight")
    table = stage_table(
        weigh(rows.groupBy(part).agg(F.count("*").alias(uses))), f"{part}-weights"
    )
    frequent = table.orderBy(F.desc(uses), part).limit(max_broadcast).drop(uses)
    sums = stage_table(
        rows.join(F.broadcast(frequent), part, "left")
        .groupBy(*owner, F.when(weight.isNull(), F.col(part)).alias(part))
        .agg(F.sum(weight).alias("settled"), F.count("*").alias("times")),
        f"{part}-sums",
    )
    rare = sums.join(table.hint("merge"), part).select(
        *owner, (F.col("times") * weight).alias("weight")
    )
    settled = sums.where(F.col(part).isNull()).select(*owner, "settled")
    return rare.union(settled).groupBy(*owner).agg(F.sum(weight).alias("weight"))


def _digest(url: Column) -> Column:
    return F.unhex(F.sha2(url, 256))
