"""Repeated passages, found word by word with marks that the words themselves set, and cut out of the text.

Every word is hashed. Each run of ``min_words`` words is marked by the first of its leading words with a very small hash,
or a fairly small one if there is none, or else by its first word; the words from there on are the mark's
fingerprint. A run's mark depends on its own words alone. Neighbouring runs mostly share one. Together they are a stretch, so a
text is a row of stretches. A passage of at least ``min_words`` words that occurs twice, wherever it begins and
ends, marks the same fingerprints in both copies, and within the passage the stretches are equal.

Stretches with a shared fingerprint are joined with the first occurrence of the same words: one row finds all their
runs at once. At the ends of a passage the stretches differ, although some of their runs are equal. There
each match is extended a word at a time: every run is joined with the first occurrence of its words.
Together these runs cover exactly the words of the repeated passages. The first occurrence stays, later ones go.

Nothing is ever joined with all its copies, only with the first, so a passage in a third of the corpus costs a row
for each stretch of each copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeway.llm.tables import let, settle

DOC = ["doc_id", "text_key"]
BLANKS, BLANK = " \t\n\x0b\x0c\r", r"[\x20\x09-\x0D]"
#: One word in so many can be a mark; where these are too far apart, one in fewer.
SHARES = (16, 5)
#: Ids of documents are dealt to so many buckets, at most 1,048,576 small rows to broadcast.
BUCKETS = 1 << 20


def _word_hashes(text: Column) -> Column:
    """A hash for each word. Plain replacing and splitting costs a fraction of what a regular expression does."""
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.transform(F.split(text, " "), lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))


def _marked(hashes: Column, before: Column, after: Column, spread: int, shares: tuple[int, ...] = SHARES) -> Column:
    """``first, last, mark`` of the runs that begin behind ``before`` and whose first ``spread`` words end ahead of ``after``.

    An entry whose ``last`` is smaller than its ``first`` holds no run.
    """
    if not shares:
        every = F.when(after - spread > before, F.sequence(before + 1, after - spread))
        return F.transform(every, lambda s: F.struct(s.alias("first"), s.alias("last"), s.alias("mark")))

    def between(ends: Column) -> Column:
        return F.transform(ends, lambda e, i: F.struct(F.coalesce(F.get(ends, i - 1), before).alias("before"), e.alias("after")))

    def stretch(gap: Column) -> Column:
        first = F.greatest(gap["before"], gap["after"] - spread) + 1
        return F.struct(first.alias("first"), F.least(gap["after"], after - spread).alias("last"), gap["after"].alias("mark"))

    def both(gaps: Column) -> Column:
        wide = F.filter(gaps, lambda gap: gap["after"] - gap["before"] > spread)
        rest = F.transform(wide, lambda gap: _marked(hashes, gap["before"], gap["after"], spread, shares[1:]))
        return F.concat(F.transform(gaps, stretch), F.flatten(rest))

    small = F.lit((1 << 64) // shares[0] - (1 << 63))
    places = F.transform(F.slice(hashes, before + 2, after - before - 1), lambda h, i: F.when(h < small, before + 1 + i))
    return let(let(F.concat(F.array_compact(places), F.array(after)), between), both)


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, text_key, first, last, fingerprint, content`` of each text of ``min_words`` words or more.

    ``first`` and ``last`` are the places where a stretch's first and last run begin.
    """
    spread = max(4 * min_words // 5, 1)

    def found(hashes: Column) -> Column:
        stretches = _marked(hashes, F.lit(-1), F.size(hashes) - min_words + spread, spread)
        return F.struct(hashes.alias("hashes"), F.when(F.size(hashes) >= min_words, stretches).alias("stretches"))

    # A column of its own, so that Spark compiles what is done with each stretch.
    listed = docs.select(*DOC, let(_word_hashes(F.col("text").cast("string")), found).alias("found"))
    return (
        listed.select(*DOC, F.col("found.hashes").alias("hashes"), F.explode("found.stretches").alias("stretch"))
        .select(*DOC, "hashes", "stretch.*")
        .where("first <= last")
        .select(
            *DOC,
            "first",
            "last",
            F.xxhash64(F.slice("hashes", F.col("mark") + 1, min_words - spread + 1)).alias("fingerprint"),
            F.xxhash64(F.slice("hashes", F.col("first") + 1, F.col("last") - F.col("first") + min_words)).alias("content"),
        )
    )


def _runs(docs: DataFrame, some: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, text_key, first, fingerprint, content``: every single run of ``some`` stretches."""
    wanted = some.groupBy(*DOC).agg(F.collect_set(F.struct("first", "last", "fingerprint")).alias("stretches"))
    texts = _join_documents(docs, settle(wanted, "open-stretches"), "inner")

    hashed = texts.select(*DOC, _word_hashes(F.col("text")).alias("hashes"), "stretches")
    return (
        hashed.select(*DOC, "hashes", F.explode("stretches").alias("stretch"))
        .select(*DOC, "hashes", "stretch.fingerprint", F.explode(F.sequence("stretch.first", "stretch.last")).alias("first"))
        .select(*DOC, "first", "fingerprint", F.xxhash64(F.slice("hashes", F.col("first") + 1, min_words)).alias("content"))
    )


def _join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was ``found`` for them, a written table.

    Only texts whose bucket has something found are shuffled; the others are told apart where they are read.
    """
    bucket = F.pmod(F.xxhash64(*DOC), F.lit(BUCKETS))
    buckets = F.broadcast(found.select(bucket.alias("bucket")).distinct())
    others = [c for c in found.columns if c not in DOC]
    found = found.select(F.col("doc_id").alias("found_doc"), F.col("text_key").alias("found_key"), *others)
    same = F.col("doc_id").eqNullSafe(F.col("found_doc")) & (F.col("text_key") == F.col("found_key"))
    joined = docs.join(buckets, bucket == F.col("bucket"), "left_semi").join(found.hint("shuffle_hash"), same, how).drop("found_doc", "found_key")
    if how == "inner":
        return joined
    return joined.unionByName(docs.join(buckets, bucket == F.col("bucket"), "left_anti"), allowMissingColumns=True)


def _with_later(places: DataFrame, min_words: int) -> DataFrame:
    """``places`` and whether each is a ``later`` copy: the same words come before it and don't reach into it."""
    words = ["fingerprint", "content"]
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "first")
    # Written, so that the join can split words with very many copies.
    origin = places.groupBy(*words).agg(F.min(order).alias("origin"), F.max(order).alias("last_place"))
    origin = settle(origin.where("origin != last_place").select(*words, "origin"), "first-places")
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_key") == F.col("origin.text_key"))
    later = ~same | (F.col("first") >= F.col("origin.first") + min_words)
    return places.join(origin, words, "left").withColumn("later", F.col("origin").isNotNull() & later).drop("origin")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, text_key, runs``: for each text, the disjoint runs of words, ``first`` to ``last``, that an earlier place holds."""
    every = settle(_stretches(docs, min_words), "stretches")
    shared = settle(every.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "shared-fingerprints")
    places = settle(_with_later(settle(every.join(shared, "fingerprint", "left_semi"), "shared-stretches"), min_words), "placed-stretches")
    # A first occurrence alone has nothing to be compared with; several different ones may be equal in part.
    several = settle(places.where("NOT later").groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "partly-equal")
    partly = places.where("NOT later").join(several, "fingerprint", "left_semi")
    runs = _with_later(settle(_runs(docs, partly, min_words), "word-runs"), min_words).withColumn("last", F.col("first"))
    later = places.where("later").select(*DOC, "first", "last").unionByName(runs.where("later").select(*DOC, "first", "last"))

    def joined(found: Column) -> Column:
        first = F.filter(found, lambda r, i: (i == 0) | (r["first"] > F.get(found, i - 1)["last"] + min_words))
        last = F.filter(found, lambda r, i: (i == F.size(found) - 1) | (F.get(found, i + 1)["first"] > r["last"] + min_words))
        return F.zip_with(first, last, lambda a, b: F.struct(a["first"].alias("first"), (b["last"] + min_words - 1).alias("last")))

    found = later.groupBy(*DOC).agg(F.collect_set(F.struct("first", "last")).alias("found"))
    return found.select(*DOC, let(F.sort_array("found"), joined).alias("runs"))


def _without(text: Column, runs: Column) -> Column:
    """``text`` without ``runs`` of its words, and the number of ``lines`` that these reach into.

    Where a cut leaves words on both sides, a line break on either side of it stays.
    """

    def blanks(piece: Column) -> Column:
        return F.regexp_extract(piece, f"^{BLANK}*", 0)

    def part(pieces: Column, first: Column, stop: Column) -> Column:
        return F.array_join(F.slice(pieces, first + 1, stop - first), "")

    def after(pieces: Column, run: Column, i: Column) -> Column:
        """What stays between a run and the next one."""
        stop = F.coalesce(F.get(runs, i + 1)["first"], F.size(pieces))

        def closed(rest: Column) -> Column:
            body, before = F.ltrim(rest, F.lit(BLANKS)), blanks(F.get(pieces, run["first"]))
            broken = before.contains("\n") & ~blanks(rest).contains("\n") & (body != "")
            return F.when(run["first"] == 0, body).when(broken, F.concat(before, body)).otherwise(rest)

        return let(part(pieces, run["last"] + 1, stop), closed)

    def kept(pieces: Column) -> Column:
        head = part(pieces, F.lit(0), F.get(runs, F.lit(0))["first"])
        gone = F.transform(runs, lambda r: F.ltrim(part(pieces, r["first"], r["last"] + 1), F.lit(BLANKS)))
        lines = F.aggregate(gone, F.lit(0), lambda n, g: n + F.regexp_count(g, F.lit("\n")) + 1)
        tail = F.array_join(F.transform(runs, lambda r, i: after(pieces, r, i)), "")
        return F.struct(F.concat(head, tail).alias("text"), lines.alias("lines"))

    # Each piece is a word with the blanks before it; blanks at the end are a piece of their own.
    return let(F.regexp_extract_all(text, F.lit(f"{BLANK}*[^\\x20\\x09-\\x0D]+|{BLANK}+"), F.lit(0)), kept)


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``, and ``removed_lines``.

    All other columns stay as they are. Passages are ``min_words`` words or more in a row, which may begin and
    end within a line; shorter repeats, such as a licence line, stay. "Earlier" means a smaller
    ``doc_id`` (null last), then an earlier word. Blanks and line breaks between words don't
    count. Every repeated word stays at its first place. ``removed_lines`` counts the lines that each cut
    reaches into. Null and empty texts stay; a text whose every word is a repeat becomes empty. Rows that
    repeat both id and text count as one document and share its outcome.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("doc_id"),
        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"),
    )
    keyed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    joined = _join_documents(rows, settle(repeated_runs(keyed, min_words), "repeated-runs"), "left")
    joined = joined.withColumn("cut", F.when(F.col("runs").isNotNull(), _without(F.col("row.text"), F.col("runs"))))
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("text", "removed_lines")]
    return joined.select(
        *others,
        F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text"),
        F.coalesce("cut.lines", F.lit(0)).alias("removed_lines"),
    )
