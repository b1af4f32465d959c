"""Operators on multi-valued genre lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import taxonomy
from reelhouse.functions import genres as G

# Named presets for genre standardisation: sub-genre table and list separators.
PRESETS = {
    "repair": (taxonomy.REPAIR_SUBGENRES, "|"),
    "import": (taxonomy.IMPORT_SUBGENRES, ",|"),
}


def standardize_genres(
    df: DataFrame, col: str = "genres", out: str = "genres_std", preset: str = "repair",
    ignore_case: bool = False,
) -> DataFrame:
    """Map raw genre tokens to the standard list (see ``functions.genres.standardize``)."""
    subgenres, separators = PRESETS[preset]
    return df.withColumn(
        out, G.standardize(F.col(col), subgenres, separators=separators, ignore_case=ignore_case)
    )


def filter_genre_whitelist(df: DataFrame, col: str = "genres", out: str = "genres_filtered") -> DataFrame:
    """Recognised page genre names of a '|' list, standard spelling, once each; else null."""
    return df.withColumn(out, G.whitelist_text(F.col(col)))


def explode_genres(df: DataFrame, keep_unknown: bool = True, col: str = "genres") -> DataFrame:
    """One row per non-blank '|' token of ``col`` (repeats kept), as column ``genre``.

    With ``keep_unknown`` a null or empty list gives one 'Unknown' row; without it (imports)
    a list equal to 'Unknown' gives no rows. A list of only separators gives no rows.
    """
    toks = G.tokens(F.col(col))
    if keep_unknown:
        missing = F.col(col).isNull() | (F.col(col) == "")
        arr = F.when(missing, F.array(F.lit(taxonomy.UNKNOWN))).otherwise(toks)
    else:
        arr = F.when(
            F.col(col).isNull() | (F.col(col) == taxonomy.UNKNOWN), F.array().cast("array<string>")
        ).otherwise(toks)
    return df.withColumn("genre", F.explode(arr))


def genre_rows(df: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """The genre_map rows of titles: imdb_id, title, genre, imdb_rating, year, content_type."""
    return explode_genres(df, keep_unknown).select(
        "imdb_id", "title", "genre", "imdb_rating", "year", "content_type"
    )
