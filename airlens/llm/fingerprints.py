"""Fingerprints that tell whether, how much and where two texts differ.

A fingerprint is a Merkle tree.  Its leaves are the paragraphs (lines), blank
lines divide these into sections, and the hash of every node above covers the
hashes below it, so equal roots mean equal texts.  Under its paragraph stand
short marks of the phrases, which measure how much of a changed one is left.

Written as text, a fingerprint lists its nodes from the root down, each before
those below it: ``r<64 hex digits>``, then ``s<16>`` per section, ``p<16>`` per
paragraph and the six digits of each mark, with one space in between.  All of
it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line breaks stay with the text before them, so the parts make up the text.
SECTION_END = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)(?=[^\n])"
# A phrase ends after a sentence, or after so many characters.
PHRASE = r"[^.!?\n]{1,32}[.!?]*|[.!?]+"
MARK_DIGITS = 6
NODE_DIGITS = 16


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null reads as empty, which has one empty paragraph."""

    def paragraph(part: Column) -> Column:
        marks = F.transform(F.regexp_extract_all(part, F.lit(PHRASE), F.lit(0)), lambda phrase: F.left(F.md5(phrase), F.lit(MARK_DIGITS)))
        return F.struct(F.sha2(part, 256).alias("hash"), F.array_join(marks, " ").alias("below"))

    def parent(letter: str) -> Column:
        """A node over an array of nodes of the next level, whose names start with ``letter``."""

        def over(nodes: Column) -> Column:
            shown = F.transform(
                nodes,
                lambda node: F.rtrim(F.concat(F.lit(letter), F.left(node["hash"], F.lit(NODE_DIGITS)), F.lit(" "), node["below"])),
            )
            hashes = F.array_join(F.transform(nodes, lambda node: node["hash"]), "")
            return F.struct(F.sha2(hashes, 256).alias("hash"), F.array_join(shown, " ").alias("below"))

        return over

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_END),
        lambda section: F.transform(F.split(section, PARAGRAPH_END), paragraph),
    )
    # A function of an array's only element evaluates the sections once.
    root = F.transform(F.array(F.transform(sections, parent("p"))), parent("s"))[0]
    return F.transform(F.array(root), lambda node: F.concat(F.lit("r"), node["hash"], F.lit(" "), node["below"]))[0]


def marks(print_: Column) -> Column:
    """The distinct phrase marks of a fingerprint."""
    return F.array_distinct(F.filter(F.split(print_, " "), lambda node: F.length(node) == MARK_DIGITS))


def likeness_of_marks(same: Column, first: Column, second: Column) -> Column:
    """Twice the common marks over the marks of both; ``same`` fingerprints have likeness 1."""
    total = F.size(first) + F.size(second)
    shared = F.size(F.array_intersect(first, second))
    return F.when(same, 1.0).when(total == 0, 0.0).otherwise(2.0 * shared / total)


def likeness(first: Column, second: Column) -> Column:
    """How much two fingerprints share, from 0 to 1; 1 for equal texts, null without one of them."""
    return F.when(first.isNotNull() & second.isNotNull(), likeness_of_marks(first == second, marks(first), marks(second)))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where the text of ``new`` has paragraphs that ``old`` lacks: ``(section, paragraph)`` from 0.

    Sections that both hold are passed over whole; only the differing ones are
    opened.  Paragraphs that only moved count as unchanged.
    """

    def parts(print_: Column) -> Column:
        return F.filter(F.split(print_, " (?=s)"), lambda part: F.startswith(part, F.lit("s")))

    def paragraphs(section: Column) -> Column:
        return F.filter(F.split(section, " "), lambda node: F.startswith(node, F.lit("p")))

    known = F.flatten(F.transform(parts(old), paragraphs))
    opened = F.transform(
        parts(new),
        lambda section, i: F.when(F.array_contains(parts(old), section), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.filter(
                F.transform(
                    paragraphs(section),
                    lambda node, j: F.when(~F.array_contains(known, node), F.struct(i.alias("section"), j.alias("paragraph"))),
                ),
                lambda place: place.isNotNull(),
            )
        ),
    )
    return F.flatten(opened)


def fingerprint_texts(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``carry`` columns and the ``fingerprint`` of every row.

    Null and empty texts share one fingerprint, repeated rows are treated one by
    one, and other columns are not read.  ``carry`` may not name ``fingerprint``.
    """
    return docs.select(*carry, fingerprint(docs[text]).alias("fingerprint"))
