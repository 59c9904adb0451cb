"""Removal of passages that repeat across a corpus, line by line.

Two kinds of runs of lines are looked up in the whole corpus. From every line on,
the shortest run with enough words, so that no shared passage of that size is
missed wherever it stands. And content-defined chunks of several lines, for
shorter passages: a chunk ends where a rolling hash over the last two line hashes
meets a condition, so inserting or deleting lines shifts no boundary further on.
Runs whose hash occurs more than once are extended line by line in both
directions, and all are compared by SHA-256; all but the first copy go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import fresh
from gridweather.session import ensure_checkpoint_dir
from gridweather.sinks.tables import stored

#: Places of runs are packed into one number: first line, then number of lines.
_LINES = 1 << 31


def _place(start: Column, count: Column) -> Column:
    return start.cast("long") * _LINES + count


def _start(place: Column) -> Column:
    return F.floor(place / _LINES).cast("int")


def _count(place: Column) -> Column:
    return F.pmod(place, F.lit(_LINES)).cast("int")


def _once(value: Column, then) -> Column:
    """The array ``then(value)``, with ``value`` worked out once."""
    return F.flatten(F.transform(F.array(value), then))


def _words(lines: Column, enough: int) -> Column:
    """Words of each line, ``enough`` at most; an empty line counts as one."""
    return F.transform(lines, lambda x: F.least(F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1, F.lit(enough)))


def _under(words: Column, enough: int) -> Column:
    """How many of the first lines have fewer than ``enough`` words together."""
    step = lambda a, w: F.when(a["sum"] + w < enough, F.struct((a["n"] + 1).alias("n"), (a["sum"] + w).alias("sum"))).otherwise(F.struct(a["n"].alias("n"), F.lit(enough).alias("sum")))
    return F.aggregate(words, F.struct(F.lit(0).alias("n"), F.lit(0).alias("sum")), step, lambda a: a["n"])


def _after(words: Column, line: Column, enough: int) -> Column:
    """How many lines from ``line`` on have fewer than ``enough`` words together."""
    return _under(F.slice(words, line + 1, F.lit(enough)), enough)


def _before(words: Column, line: Column, enough: int) -> Column:
    """How many lines up to ``line`` have fewer than ``enough`` words together."""
    first = F.greatest(line - enough + 1, F.lit(0))
    return _under(F.reverse(F.slice(words, first + 1, line - first + 1)), enough)


def _runs(lines: Column, mean_lines: int, long_words: int) -> Column:
    """Array of (place, hash) of the runs to look up: the shortest of ``long_words`` words from each line on, and shorter chunks."""
    facts = F.struct(F.transform(lines, lambda x: F.xxhash64(x)).alias("h"), _words(lines, long_words).alias("w"))
    run = lambda f, start, count: F.struct(_place(start, count).alias("place"), F.xxhash64(F.slice(f["h"], start + 1, count)).alias("hash"))

    def long(f: Column) -> Column:
        counts = F.transform(f["w"], lambda _, i: F.struct(i.alias("i"), (_after(f["w"], i, long_words) + 1).alias("n")))
        return F.transform(F.filter(counts, lambda c: c["i"] + c["n"] <= F.size(f["w"])), lambda c: run(f, c["i"], c["n"]))

    def ends(f: Column) -> Column:
        alone = lambda i: F.coalesce(F.get(f["w"], i) >= long_words, F.lit(False))
        rolled = lambda i: F.pmod(F.xxhash64(F.get(f["h"], i - 1), F.get(f["h"], i)), F.lit(mean_lines)) == 0
        last = F.size(f["w"]) - 1
        return F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | alone(i) | alone(i + 1) | rolled(i))

    def short(f: Column, end: Column) -> Column:
        start = lambda k: F.when(k == 0, F.lit(0)).otherwise(F.get(end, k - 1) + 1)
        chunks = F.transform(end, lambda e, k: F.struct(start(k).alias("i"), (e - start(k) + 1).alias("n")))
        return F.transform(F.filter(chunks, lambda c: (c["n"] > 1) & (_after(f["w"], c["i"], long_words) >= c["n"])), lambda c: run(f, c["i"], c["n"]))

    return _once(facts, lambda f: F.concat(long(f), _once(ends(f), lambda end: short(f, end))))


def _extended(lines: Column, found: Column, long_words: int) -> Column:
    """Places of the runs ``found`` and of those with more lines at either end.

    A long run needs only ends that no run from a later line reaches. A short one
    grows as far as it stays short, and up to the next short one found, from which
    the same lines are reached.
    """

    def long(w: Column, p: Column) -> Column:
        most = F.greatest(_count(p), _after(w, _start(p) + 1, long_words) + 1)
        return F.transform(F.sequence(_count(p), most), lambda n: _place(_start(p), n))

    def short(w: Column, p: Column, before: Column, after: Column) -> Column:
        start, count = _start(p), _count(p)
        most = F.least(_after(w, start, long_words), F.coalesce(_start(after) + _count(after), F.size(w)) - start)
        back = F.least(_before(w, start + count - 1, long_words), start + count - F.greatest(_start(before) - 1, F.lit(0)))
        ahead = F.transform(F.sequence(count, F.greatest(count, most)), lambda n: _place(start, n))
        return F.concat(ahead, F.transform(F.sequence(count, F.greatest(count, back)), lambda n: _place(start + count - n, n)))

    def both(w: Column) -> Column:
        is_short = lambda p: _after(w, _start(p), long_words) >= _count(p)
        shorts = _once(F.array_sort(F.filter(found, is_short)), lambda s: F.flatten(F.transform(s, lambda p, k: short(w, p, F.get(s, k - 1), F.get(s, k + 1)))))
        return F.concat(F.flatten(F.transform(F.filter(found, lambda p: ~is_short(p)), lambda p: long(w, p))), shorts)

    return F.array_distinct(_once(_words(lines, long_words), both))


def remove_repeated_lines(docs: DataFrame, mean_lines: int = 3, long_words: int = 50, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of text, all columns and rows kept.

    Every run of lines with ``long_words`` words or more that stands in an earlier
    place goes, and shorter ones that share a chunk of several lines; about one
    line in ``mean_lines`` ends a chunk. The copy in the smallest doc_id stays, the
    first one there. Rows with a null doc_id or text stay as they are and don't
    count; rows that share doc_id and text are one document. A text of which
    nothing stays is empty. ``removed`` names a column for the number of removed
    lines; a column of that name is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    split = lambda text: F.split(text, "\n")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    own = ["doc_id", "version"]
    runs = texts.select(*own, F.explode(_runs(split(F.col("text")), mean_lines, long_words)).alias("c")).select(*own, "c.*")
    # Stored, and not partitioned by hash any more: so both sides of a join are dealt anew, and a hot hash is split over tasks.
    often = stored(runs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-runs")
    found = runs.join(often, "hash").groupBy(*own).agg(F.collect_set("place").alias("found"))
    digest = lambda lines, p: F.unhex(F.sha2(F.array_join(F.slice(lines, _start(p) + 1, _count(p)), "\n"), 256))
    bodies = (
        texts.join(found.hint("shuffle_hash"), own)
        .select(*own, F.explode(_once(split(F.col("text")), lambda x: F.transform(_extended(x, F.col("found"), long_words), lambda p: F.struct(p.alias("place"), digest(x, p).alias("body"))))).alias("c"))
        .select(*own, "c.*")
        .checkpoint()
    )
    first = stored(bodies.groupBy("body").agg(F.min(F.struct(*own, "place")).alias("first")), "first-places")
    copies = bodies.join(first, "body").where(F.struct(*own, "place") != F.col("first"))
    # of a copy that begins within the first one, only what comes after that goes
    end = _start(F.col("place")) + _count(F.col("place"))
    begin = F.when(F.struct(*own) == F.struct("first.doc_id", "first.version"), F.greatest(_start(F.col("place")), _start(F.col("first.place")) + _count(F.col("place")))).otherwise(_start(F.col("place")))
    gone, key, version = (fresh(docs, x) for x in ("gone", "gone_from", "gone_version"))
    away = (
        copies.groupBy(F.col("doc_id").alias(key), F.col("version").alias(version))
        .agg(F.collect_set(_place(begin, end - begin)).alias(gone))
        .withColumn(gone, F.array_distinct(F.flatten(F.transform(gone, lambda p: F.sequence(_start(p), _start(p) + _count(p) - 1)))))
    )

    stay = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col(gone)), lambda i: F.get(x, i))
    text = F.array_join(_once(split(F.col("text")), stay), "\n")
    hit = F.col(gone).isNotNull() & F.col("text").isNotNull()
    out = docs.join(away.hint("shuffle_hash"), (F.col("doc_id") == F.col(key)) & (F.xxhash64("text") == F.col(version)), "left")
    extra = [F.when(hit, F.size(gone)).otherwise(0).cast("long").alias(removed)] if removed else []
    kept = [c for c in docs.columns if c != removed]
    return out.select(*[F.when(hit, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in kept], *extra)
