"""Removal of repeated runs of lines, with DataFrame operations only.

Every line is a symbol and every document a sequence of them.  The suffixes of all sequences are
ranked by prefix doubling: ranks over blocks of 1 line give ranks over blocks of 2, those give
blocks of 4, and so on, each time by sorting the distinct pairs of neighbouring ranks.  Suffixes
of equal rank form an interval of the suffix array whose common prefix is at least the block.
Suffixes that nothing else shares drop out at once, and doubling ends when no shared block is too
short to count.

A repeated run of any length is the union of the shortest runs that count: one from each of its
lines on, and one up to its last line.  Two such runs are equal if they have as many lines and
the same ranks of two blocks that cover them, one at each end.  The first copy of a run stays and
the lines of later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["doc_id", "_row"]


def _place() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row", "pos")


def _shared(blocks: DataFrame, symbols: list[str]) -> DataFrame:
    """Symbols that occur more than once, with their first place.  They are counted before they
    are sorted or joined, so a very common line is one row per task."""
    return blocks.groupBy(*symbols).agg(F.count("*").alias("_n"), F.min(_place()).alias("_first")).filter("_n > 1").drop("_n")


def _ranked(blocks: DataFrame, symbols: list[str]) -> DataFrame:
    """``blocks`` whose symbols occur more than once, with their rank in sorted order."""
    ranks = _shared(blocks, symbols).orderBy(*symbols).withColumn("rank", F.monotonically_increasing_id())
    return blocks.join(ranks, symbols).select(*KEY, "pos", "chars", "rank", (_place() != F.col("_first")).alias("later"))


def _shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, _row, pos, n): for each of the shared ``lines`` the shortest run from it, and the
    shortest run up to it, of at least ``min_chars`` characters.  Runs with a line that is not
    shared are left out, and so are those of one or two lines, which are blocks themselves."""
    own = Window.partitionBy(*KEY)
    placed = lines.withColumn("end", F.sum("chars").over(own.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))

    def run(frame: Window, spare: Column) -> Column:
        first, n = F.min("pos").over(frame), F.count("*").over(frame).cast("int")
        whole = (F.max("pos").over(frame) - first + 1 == n) & (F.sum("chars").over(frame) - spare >= min_chars)
        return F.struct(first.alias("pos"), n.alias("n"), whole.alias("whole"))

    ahead = run(own.orderBy("start").rangeBetween(0, min_chars - 1), F.lit(0))
    # A run up to a line that is too short without it is also the shortest from its first line.
    behind = run(own.orderBy("end").rangeBetween(1 - min_chars, 0), F.col("chars"))
    return placed.withColumn("start", F.col("end") - F.col("chars")).select(
        *KEY, ahead.alias("ahead"), behind.alias("behind")).select(
        *KEY, F.explode(F.array("ahead", "behind")).alias("run")).select(*KEY, "run.*").filter("whole and n > 2").drop("whole")


def _with_rank(runs: DataFrame, level: DataFrame, at: Column, name: str) -> DataFrame:
    """``runs`` with the rank of the block that starts at line ``at``; those without one go."""
    blocks = level.select(F.col("doc_id").alias("_id"), F.col("_row").alias("_key"), F.col("pos").alias("_at"), F.col("rank").alias(name))
    return runs.join(blocks, (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (at == F.col("_at"))).drop("_id", "_key", "_at")


def _cut(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each row as ``_doc``, what is left of its text, and how many lines it had and lost."""
    row = F.xxhash64("doc_id", "text").alias("_row")
    lines = F.split(F.col("text"), "\n", -1)
    symbols = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), (F.char_length(x) + 1).alias("chars")))
    single = (docs.filter(F.col("text") != "").select("doc_id", row, symbols.alias("_lines")).dropDuplicates(KEY)
              .select(*KEY, F.posexplode("_lines").alias("pos", "_s")).select(*KEY, "pos", "_s.line", "_s.chars"))
    level, size, found = _ranked(single, ["line"]).checkpoint(), 1, []
    runs = _shortest_runs(level, min_chars).checkpoint()
    every = lambda n: F.explode(F.sequence("pos", F.col("pos") + n - 1)).alias("pos")
    while True:
        counts = F.col("chars") >= min_chars
        found.append(level.filter(counts & F.col("later")).select(*KEY, every(F.lit(size))))
        if level.filter(~counts).isEmpty():
            break
        if size > 1:
            between = runs.filter((F.col("n") > size) & (F.col("n") < 2 * size))
            named = _with_rank(_with_rank(between, level, F.col("pos"), "this"), level, F.col("pos") + F.col("n") - size, "next")
            symbols = ["n", "this", "next"]
            found.append(named.join(_shared(named, symbols), symbols).filter(_place() != F.col("_first")).select(*KEY, every(F.col("n"))))
        ahead = Window.partitionBy(*KEY).orderBy("pos").rangeBetween(size, size)
        pairs = level.select(*KEY, "pos", F.col("rank").alias("this"), F.first("rank").over(ahead).alias("next"),
                             (F.col("chars") + F.first("chars").over(ahead)).alias("chars"))
        level, size = _ranked(pairs.filter("next is not null"), ["this", "next"]).checkpoint(), 2 * size
    removed = found[0]
    for more in found[1:]:
        removed = removed.unionByName(more)
    removed = removed.groupBy(*KEY).agg(F.collect_set("pos").alias("_gone")).withColumnRenamed("doc_id", "_id")
    joined = docs.select(row, "doc_id", "text", F.struct("*").alias("_doc")).join(
        removed.withColumnRenamed("_row", "_key"), (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    total = F.coalesce(F.when(F.col("text") != "", F.size(lines)), F.lit(0))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    return joined.select("_doc", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("_left"),
                         total.alias("_total"), F.coalesce(F.size("_gone"), F.lit(0)).alias("_removed"))


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` after the cut: only text differs."""
    return [F.col("_left").alias(c) if c == "text" else F.col("_doc").getField(c).alias(c) for c in docs.columns]


def remove_repeated_lines(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``docs`` with later copies of repeated lines taken out of ``text``, and the columns n_lines
    and n_removed.

    A run of any number of lines counts as repeated when the same lines stand elsewhere too and
    have at least ``min_chars`` characters, line ends included.  The copy with the smallest
    (doc_id, line number) stays; null doc_ids come last.  Lines are parted by "\\n" and compared
    as they are.  Null and empty texts stay as they are, with no line removed.  Rows that repeat
    both doc_id and text count as one document and are treated alike.  An empty table stays
    empty.  Other columns are kept, whatever their names; columns named n_lines or n_removed are
    replaced.
    """
    own = [c for c, name in zip(_columns(docs), docs.columns) if name not in ("n_lines", "n_removed")]
    return _cut(docs, min_chars).select(*own, F.col("_total").alias("n_lines"), F.col("_removed").alias("n_removed"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``docs`` after the same cut, with its own columns only, all but text unchanged.  Documents of
    which nothing but white space is left go; those that were blank before stay."""
    return _cut(docs, min_chars).filter("_removed = 0 or trim(_left) != ''").select(_columns(docs))
