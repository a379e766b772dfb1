"""Operators over comma-separated text: tokens, inverted indexes and most frequent tokens.

Tokens follow the classic line-split rule: split at every comma, drop trailing empty
tokens, keep leading and inner ones; a blank line is one empty token and a line of only
commas has none.  Tokens are compared by code points: no trimming, case folding or Unicode
normalization.

Scale notes.  One token (``US``) can sit on more than half of all lines.  Index building
therefore first counts occurrences per ``(token, line_no)`` with map-side partial
aggregation -- which spreads the hot token over its distinct line numbers -- and only then
gathers one small ``(line_no, count)`` entry per distinct line number for each token.  The
full posting list of a token is produced at the very end from those entries, since the
output row must hold it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.functions.text import split_keep_inner
from linkdex.session import stored


def tokenize_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``src, line_no, pos, token``: one row per token occurrence; ``pos`` is 1-based."""
    return lines.select(
        "src", "line_no", F.posexplode(split_keep_inner(F.col("line"), sep)).alias("_p", "token")
    ).select("src", "line_no", (F.col("_p") + 1).cast("bigint").alias("pos"), "token")


def collect_postings(tokens: DataFrame, order: str = "text") -> DataFrame:
    """``token, postings``: every occurrence's ``line_no``, repeats kept, sorted.

    ``order="text"`` sorts line numbers by their decimal text (``10`` before ``2``);
    ``order="numeric"`` sorts them as numbers.
    """
    if order not in ("text", "numeric"):
        raise ValueError("order must be 'text' or 'numeric'")
    return gather_postings(tokens.groupBy("token", "line_no").agg(F.count(F.lit(1)).alias("_n")), order)


def gather_postings(per_line: DataFrame, order: str = "text") -> DataFrame:
    """``token, postings`` from the occurrences ``_n`` of each ``token`` and ``line_no``."""
    key = F.col("line_no").cast("string") if order == "text" else F.col("line_no")
    entries = per_line.groupBy("token").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("line_no").alias("v"), F.col("_n").alias("n")))).alias(
            "_e"
        )
    )
    postings = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return entries.select("token", postings.alias("postings"))


def inverted_index(lines: DataFrame, sep: str = ",", order: str = "text") -> DataFrame:
    """Inverted index of a line table, postings pooled over all files."""
    return collect_postings(tokenize_lines(lines, sep).select("token", "line_no"), order)


def token_counts(index: DataFrame) -> DataFrame:
    """Occurrences recorded on each index line: the length of its posting list."""
    cols = [c for c in ("src", "line_no") if c in index.columns]
    return index.select(*cols, "token", F.size("postings").cast("bigint").alias("n"))


def argmax_with_ties(counts: DataFrame, key: str, value: str, keys_out: str = "tokens", value_out: str = "max_count") -> DataFrame:
    """One row: every ``key`` whose ``value`` equals the global maximum, sorted, and that maximum.

    The maximum is a global partial/final aggregate (one row), joined back with a broadcast
    equi-join, so the full table is never sorted or gathered.  Empty input gives ``[]`` and 0.
    """
    top = counts.agg(F.max(value).alias("_max"))
    tied = counts.join(F.broadcast(top), F.col(value) == F.col("_max"))
    return tied.agg(
        F.sort_array(F.collect_list(key)).alias(keys_out),
        F.coalesce(F.max(value), F.lit(0)).cast("bigint").alias(value_out),
    )


def occurrence_counts(tokens: DataFrame) -> DataFrame:
    """``token, n``: occurrences per distinct token."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``tokens, max_count``: the most frequent tokens of a line table, all ties, no index."""
    return argmax_with_ties(occurrence_counts(tokenize_lines(lines, sep)), "token", "n")


def token_line_frequency(tokens: DataFrame) -> DataFrame:
    """``token, n_lines, n_occurrences``: distinct lines holding each token, and occurrences."""
    per_line = tokens.groupBy("token", "src", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_n").cast("bigint").alias("n_occurrences")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts found on two or more lines, with their first copy by src, line_no."""
    grouped = lines.where(F.col("line") != "").groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("src", "line_no")).alias("_first")
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        "line", "n_copies", F.col("_first.src").alias("first_src"), F.col("_first.line_no").alias("first_line_no")
    )


def fold_token(token: Column) -> Column:
    """NFC normalization, then leading/trailing spaces removed, then Unicode lower case."""
    return _fold_udf()(token)


def _fold_udf():
    """Vectorised folding (Spark has no built-in Unicode normalization).

    The function is self-contained so Python workers need nothing but the standard library.
    """

    @F.pandas_udf("string")
    def fold(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip(" ").lower())

    return fold


def token_variant_groups(tokens: DataFrame) -> DataFrame:
    """Distinct tokens that fold (NFC, outer spaces, case) to the same form as another token.

    Folding runs once per distinct token, after occurrences are counted.
    """
    counts = occurrence_counts(tokens)
    folded = counts.select("token", fold_token(F.col("token")).alias("folded"), F.col("n").alias("n_occurrences"))
    w = Window.partitionBy("folded")
    return (
        folded.withColumn("_k", F.count(F.lit(1)).over(w))
        .where(F.col("_k") >= 2)
        .select("token", "folded", F.col("n_occurrences").cast("bigint").alias("n_occurrences"))
    )


#: Lines with more frequent tokens than this are dealt out again before their pairs are formed.
LONG_LINE = 100


def frequent_token_pairs(lines: DataFrame, per_thousand: float = 1.0) -> DataFrame:
    """``token_a, token_b, n_lines, lift`` for token pairs on at least that many in 1,000 lines.

    A pair is only as frequent as its rarer token, so rare tokens go first, before any pair is
    formed.  Pairs are counted with map-side partial sums.  ``lift`` compares ``n_lines`` with what
    chance would give.  A token repeated within a line counts once.

    A long line may hold thousands of frequent tokens, hence millions of pairs.  Each of its tokens
    forms its pairs with later ones as a row of its own, and these rows are spread over all tasks.
    """
    least = lines.agg(F.count("*").alias("n_all")).select("n_all", (F.col("n_all") * per_thousand / 1000).alias("least"))
    on_line = tokenize_lines(lines).select("src", "line_no", "token").distinct()
    frequent = on_line.groupBy("token").agg(F.count("*").alias("n")).join(F.broadcast(least), F.col("n") >= F.col("least"))
    kept = on_line.join(frequent.select("token"), "token").groupBy("src", "line_no").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    later = lambda some: some.select(F.posexplode("tokens").alias("at", "token_a"), "tokens").selectExpr("token_a", "slice(tokens, at + 2, size(tokens)) AS later")
    short, long = later(kept.where(F.size("tokens") <= LONG_LINE)), later(kept.where(F.size("tokens") > LONG_LINE))
    pairs = short.unionByName(long.repartition("token_a", F.size("later"))).select("token_a", F.explode("later").alias("token_b"))
    counted = pairs.groupBy("token_a", "token_b").agg(F.count("*").alias("n_lines"))
    a, b = frequent.select(F.col("token").alias("token_a"), F.col("n").alias("n_a"), "least", "n_all"), frequent.select(F.col("token").alias("token_b"), F.col("n").alias("n_b"))
    lift = F.col("n_lines") * F.col("n_all").cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.join(a, "token_a").where(F.col("n_lines") >= F.col("least")).join(b, "token_b").select("token_a", "token_b", "n_lines", lift.alias("lift"))


def search_lines(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id, src, line_no, n_hits``: the lines that hold every token of each search.

    ``searches`` has a row for each ``search_id`` and ``token``, in any order; repeats don't matter.
    ``n_hits`` counts the occurrences of all its tokens on the line.

    All searches share one pass over the lines, which keeps only searched tokens.  Each search
    starts from the lines of its rarest token, so a token on most lines costs no more than that.
    """
    wanted = searches.select("search_id", "token").distinct()
    found = tokenize_lines(lines).join(wanted.select("token").distinct(), "token", "left_semi")
    found = stored(found.groupBy("token", "src", "line_no").agg(F.count("*").alias("n")), "searched-tokens")
    sizes = found.groupBy("token").agg(F.count("*").alias("n_lines"))
    ranked = wanted.join(sizes, "token", "left").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    rarest = ranked.groupBy("search_id").agg(F.min(F.struct("n_lines", "token"))["token"].alias("token"), F.count("*").alias("n_tokens"))
    start = rarest.join(found, "token").select("search_id", "n_tokens", "src", "line_no", "token", "n")
    rest = wanted.join(rarest.select("search_id", "token"), ["search_id", "token"], "left_anti")
    more = start.drop("token", "n").join(rest, "search_id").join(found, ["token", "src", "line_no"]).select(*start.columns)
    whole = start.unionByName(more).groupBy("search_id", "src", "line_no", "n_tokens").agg(F.count("*").alias("n_held"), F.sum("n").alias("n_hits"))
    return whole.where("n_held = n_tokens").select("search_id", "src", "line_no", "n_hits")


def merge_index(saved: DataFrame, added: DataFrame) -> DataFrame:
    """``token, postings`` of two indexes together, each list sorted by decimal text, repeats kept.

    ``saved`` may have several rows for a token.  Lists are joined as they are, so text that was
    indexed before isn't read again.
    """
    lists = saved.select("token", "postings").unionByName(added.select("token", "postings"))
    numbers = F.transform(F.flatten(F.collect_list("postings")), lambda n: F.struct(n.cast("string").alias("text"), n.alias("number")))
    return lists.groupBy("token").agg(F.transform(F.sort_array(numbers), lambda n: n["number"]).alias("postings"))
