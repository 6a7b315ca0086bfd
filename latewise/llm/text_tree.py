"""Fingerprints of documents as Merkle trees over their paragraphs and sections.

The leaves are the digests of the paragraphs (lines). A section ends after each
paragraph whose digest says so, about every eighth, which makes its borders
move with the text when something is inserted before it. Its digest covers its
paragraphs, and the root covers the sections: equal roots mean equal texts. A
fingerprint also keeps short codes of the pieces that each paragraph consists
of, in the order of the tree, so two fingerprints show how much the texts share
and in which paragraphs they differ. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces end at the first white space after 32 characters; without any, after 128.
_PIECE = r"(?s).{32,127}?\s|.{1,128}"
_CODE = 6
_ROOT = 64


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text_column`` as column ``name``, replacing one of that name.

    A fingerprint is the root (64 hex digits), a colon, and the piece codes of
    all paragraphs, each followed by a dot, or by a slash where a section ends.
    A missing text is an empty one, which is one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "\n", -1)
    codes = lambda paragraph: F.array_join(
        F.transform(F.regexp_extract_all(paragraph, F.lit(_PIECE), F.lit(0)), lambda piece: F.left(_digest(piece), F.lit(_CODE))), ""
    )
    leaves = F.transform(paragraphs, lambda p: F.struct(_digest(p).alias("digest"), codes(p).alias("codes")))
    border = lambda leaf: F.when(leaf["digest"] < "2", "/").otherwise(".")
    held = "_" + max([*docs.columns, name], key=len)  # no column has so long a name
    sections = F.split(F.array_join(F.transform(held, lambda leaf: F.concat(leaf["digest"], border(leaf))), ""), "/")
    root = _digest(F.array_join(F.transform(sections, _digest), ""))
    listed = F.array_join(F.transform(held, lambda leaf: F.concat(leaf["codes"], border(leaf))), "")
    kept = [F.col(f"`{column}`") for column in docs.columns if column != name]
    return docs.select(*kept, leaves.alias(held)).select(*kept, F.concat(root, F.lit(":"), listed).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints: twice the shared pieces over all pieces.

    Equal fingerprints give 1; a missing one gives null.
    """
    pieces = lambda tree: F.array_distinct(F.regexp_extract_all(F.substr(tree, F.lit(_ROOT + 2)), F.lit(f"[0-9a-f]{{{_CODE}}}"), F.lit(0)))
    share = F.try_divide(
        2 * F.size(F.array_intersect(pieces(one), pieces(other))), F.size(pieces(one)) + F.size(pieces(other))
    )
    return F.when(one == other, F.lit(1.0)).when(one.isNotNull() & other.isNotNull(), F.coalesce(share, F.lit(0.0)))


def changed_paragraphs(before: Column, after: Column) -> Column:
    """The numbers (from 0) of the paragraphs of ``after`` that ``before`` lacks, by their fingerprints.

    Sections that both trees have are passed over as a whole. White space at
    the end of a paragraph belongs to it.
    """
    tree = lambda root: F.regexp_extract_all(F.substr(root, F.lit(_ROOT + 2)), F.lit("[0-9a-f]*[./]"), F.lit(0))
    sections = lambda root: F.split(F.substr(root, F.lit(_ROOT + 2)), "(?<=/)")
    known = F.flatten(F.transform(
        F.array_except(sections(before), sections(after)), lambda s: F.regexp_extract_all(s, F.lit("[0-9a-f]*[./]"), F.lit(0))
    ))
    shared = F.flatten(F.transform(
        F.array_intersect(sections(before), sections(after)), lambda s: F.regexp_extract_all(s, F.lit("[0-9a-f]*[./]"), F.lit(0))
    ))
    numbered = F.transform(tree(after), lambda paragraph, at: F.struct(paragraph.alias("codes"), at.alias("at")))
    missing = F.filter(numbered, lambda p: ~F.array_contains(known, p["codes"]) & ~F.array_contains(shared, p["codes"]))
    return F.when(before == after, F.array().cast("array<int>")).otherwise(missing["at"])
