"""Removal of text that recurs across documents: passages wherever they stand, and lines by their template.

Texts are cut into units: lines, sentences within lines, and pieces of long stretches without a sentence end. Such a
stretch is cut after words picked by their hash, so a shared passage gives equal units wherever it stands. Tokens with a
digit are fields of a unit; the unit's own template is the rest.

Other fields are found as log parsers do, in a tree: a unit walks down by its number of tokens, then by its leading
tokens. Within a leaf, tokens that are rarer at their position than the better half of the unit's tokens are fields, and
the units that agree in the others share a wider template. At least half of the units with one of these others must
belong to it, so sentences that only have common words in the same places share none.

A template recurs by the number of different documents that have it. Documents with new text, however short, are different;
those that only repeat or edit shared units are copies of each other, which another operator removes.
Short units must be in ``min_documents`` documents. Where units of ``PASSAGE`` tokens or more together stand in a row,
``passage_documents`` are enough. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import count_documents, growing, staged

LEADING = 2
# Tokens at both ends of a unit by which its edited forms are known.
EDGE = 3
PASSAGE = 50
# A token with a digit. It is tried only at the start of a token and never steps back, so long tokens stay cheap.
FIELD = r"(?<!\S)[^\s\d]*+\d\S*+"
# What ends a unit, with the blank after it.
UNIT_END = r"[\n。！？]|[.!?][\"'”’)\]]?[ \t](?=\S)"
WORD_START = r"(?<=\s)(?=\S)"
# Characters of a unit from which it is cut further, on average after every ``CUT_EVERY`` words.
LONG, CUT_EVERY = 300, 12
# Two code points that Unicode keeps out of texts: they mark cuts and gaps while a text is taken apart.
MARK = "\ufdd0\ufdd1"


def units_of(text: Column) -> Column:
    """The units of a text, each with the blanks or line break after it. Joined they give the text again."""
    def pieces(unit: Column) -> Column:
        marked = F.transform(F.split(unit, WORD_START), lambda word: F.when(
            F.pmod(F.xxhash64(F.rtrim(word)), F.lit(CUT_EVERY)) == 0, F.concat(word, F.lit(MARK))
        ).otherwise(word))
        return F.split(F.array_join(marked, ""), MARK)

    return F.flatten(F.transform(F.split(F.regexp_replace(text, UNIT_END, f"$0{MARK}"), MARK), lambda unit: F.when(
        F.length(unit) > LONG, pieces(unit)
    ).otherwise(F.array(unit))))


def row_id(key: str, text: str) -> Column:
    """Tells rows apart, also those that share a key or have none."""
    return F.xxhash64(F.col(key), F.col(text))


def tokens_of(unit: Column) -> Column:
    """The tokens of a unit, each with a digit as a wildcard."""
    # Few units have digits or tabs, and looking for them first is much cheaper than replacing them.
    replaced = F.regexp_replace(F.regexp_replace(unit, FIELD, "*"), r"\s", " ")
    plain = F.when(unit.rlike(r"[\d\t\r\f\x0b]"), replaced).otherwise(unit)
    return F.array_remove(F.split(F.trim(plain, F.lit(" \n")), " "), "")


def unit_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row its number of tokens, a hash of all its units, and place, size, template and edges of each."""
    split = docs.where(F.col(text).isNotNull()).select(
        row_id(key, text).alias("row"), F.transform(units_of(F.col(text)), tokens_of).alias("units")
    )
    hashed = split.select("row", F.transform("units", lambda tokens, i: F.struct(
        i.alias("at"), F.size(tokens).alias("n"), F.xxhash64(tokens).alias("template"),
        F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING)).alias("leaf"),
        F.xxhash64(F.slice(tokens, 1, EDGE)).alias("head"),
        F.xxhash64(F.slice(tokens, F.greatest(F.size(tokens) - EDGE + 1, F.lit(1)), EDGE)).alias("tail"),
        F.transform(F.slice(tokens, LEADING + 1, F.greatest(F.size(tokens) - LEADING, F.lit(0))), lambda t: F.hash(t)).alias("rest"),
    )).alias("units"))
    return hashed.select(
        "row",
        F.aggregate("units", F.lit(0), lambda n, unit: n + unit["n"]).alias("size"),
        F.aggregate("units", F.lit(0).cast("bigint"), lambda h, unit: h.bitwiseXOR(unit["template"])).alias("whole"),
        "units",
    )


def wider_templates(units: DataFrame, min_documents: int) -> DataFrame:
    """Templates with fields found by comparison: ``template``, the unit's own, and ``wider``."""
    leaves = units.groupBy("leaf").agg(F.count("*").alias("units")).where(F.col("units") >= min_documents)
    crowded = units.join(growing(leaves), "leaf", "left_semi")
    kinds = staged(crowded.groupBy("template", "leaf", "rest").agg(F.count("*").alias("units")), "templates")
    tokens = kinds.select("template", "leaf", "units", F.size("rest").alias("n"), F.posexplode("rest").alias("at", "token"))
    tokens = tokens.select("template", "units", "n", F.xxhash64("leaf", "at", "token").alias("slot"))
    slots = tokens.groupBy("slot").agg(F.sum("units").alias("times")).where(F.col("times") >= min_documents)
    common = tokens.join(growing(slots), "slot").groupBy("template", "units", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "slot")), asc=False).alias("slots")
    )
    half = F.ceil(F.col("n") / 2).cast("int")
    fixed = common.where(F.size("slots") >= half).withColumn("least", F.get("slots", half - 1)["times"]).select(
        "template", "units", "least",
        F.xxhash64("n", F.array_sort(F.filter("slots", lambda x: x["times"] >= F.col("least"))["slot"])).alias("wider"),
    )
    sizes = fixed.groupBy("wider").agg(F.sum("units").alias("units"), F.min("least").alias("least"))
    real = sizes.where((F.col("units") >= min_documents) & (2 * F.col("units") >= F.col("least"))).select("wider")
    return fixed.select("template", "wider").join(growing(real), "wider", "left_semi")


def recurring_units(
    docs: DataFrame, min_documents: int, passage_documents: int, min_tokens: int, key: str, text: str
) -> DataFrame:
    """Rows with recurring units: ``row``, and ``recurring``, the numbers of these units from 0."""
    table = staged(unit_table(docs, key, text), "units")
    units = table.select("row", F.explode("units").alias("unit")).select("row", "unit.*").where(F.col("n") >= min_tokens)
    wider = staged(wider_templates(units, min_documents), "wider-templates")
    units = units.select("row", "at", "n", "template", "head", "tail")
    shared = units.select("template", "row").distinct().groupBy("template").agg(F.count("*").alias("rows"))
    shared = shared.where(F.col("rows") >= min(min_documents, passage_documents)).select("template")
    known = shared.join(growing(wider), "template", "full")
    hits = staged(units.distinct().join(growing(known), "template").select(
        "row", "at", "n", "head", "tail", F.col("template").alias("own"), F.coalesce("wider", "template").alias("template")
    ), "shared-units")

    counts = count_documents(
        hits, units.withColumnRenamed("template", "own"), table.select("row", "size", "whole"), "template"
    )
    often = F.col("all") >= min_documents
    in_passages = F.col("alone") + (F.col("all") > F.col("alone")).cast("int") >= passage_documents
    verdicts = counts.where(often | in_passages).select("template", often.alias("often"))

    found = hits.join(growing(verdicts), "template").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "n", "often"))).alias("units")
    )
    # Units in a row have the same distance between their place in the text and their place in the list.
    runs = found.select("row", F.posexplode("units").alias("i", "unit")).groupBy(
        "row", (F.col("unit.at") - F.col("i")).alias("run")
    ).agg(F.sum("unit.n").alias("n"), F.collect_list("unit").alias("units"))
    gone = F.filter("units", lambda unit: unit["often"] | (F.col("n") >= PASSAGE))
    return runs.select("row", F.explode(gone["at"]).alias("at")).groupBy("row").agg(F.collect_list("at").alias("recurring"))


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 10, min_tokens: int = 4, key: str = "doc_id", text: str = "text",
    passage_documents: int = 3,
) -> DataFrame:
    """Drop recurring lines and passages from every document.

    Returns the columns of ``docs``, the text without them, and ``n_lines`` and ``n_dropped``, the lines that it had and
    those that went, in whole or in part; these replace columns of such names. Units with fewer than ``min_tokens``
    tokens stay. Null texts stay null and have no lines. A document that loses all lines stays with an empty text. An
    empty table gives an empty result.
    """
    found = recurring_units(docs, min_documents, passage_documents, min_tokens, key, text)
    # Names with a blank, so that columns of the caller keep theirs.
    found = staged(found.select(F.col("row").alias("its row"), F.col("recurring").alias("its units")), "recurring-units")
    marked = F.array_join(F.transform(units_of(F.col(f"`{text}`")), lambda unit, i: F.when(
        F.array_contains("its units", i), F.when(unit.endswith("\n"), MARK + "\n").otherwise(MARK)
    ).otherwise(unit)), "")
    # Whole lines go with their line break; the last one with the break before it.
    gaps = f"(?:{MARK})+"
    rest = F.regexp_replace("its marks", rf"\A(?:{gaps}\n)*{gaps}\z|\A(?:{gaps}\n)+|\n{gaps}(?=\n|\z)", "")
    rest = F.regexp_replace(rest, rf"[ \t]*{gaps}(?=\n|\z)|{gaps}", "")
    kept = [f"`{c}`" for c in docs.columns if c not in ("n_lines", "n_dropped")]
    changed = F.col("its units").isNotNull()
    return (
        docs.join(growing(found), row_id(key, text) == F.col("its row"), "left")
        .withColumn("its marks", F.when(changed, marked))
        .withColumn("n_lines", F.coalesce(F.size(F.split(text, "\n")), F.lit(0)))
        .withColumn("n_dropped", F.when(
            changed, F.size(F.filter(F.split("its marks", "\n"), lambda line: line.contains(MARK)))
        ).otherwise(0))
        .withColumn(text, F.when(changed, rest).otherwise(F.col(text)))
        .select(*kept, "n_lines", "n_dropped")
    )
