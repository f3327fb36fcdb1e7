"""Display values of a catalog card: rounded rating, labels and a rating band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels the catalog shows for missing values (kept in the catalog's language).
NO_GENRE_LABEL = "Non renseigné"
UNKNOWN_NETWORK_LABEL = "Chaîne inconnue"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def label_or_default(text: Column | str, default: str, blanks: tuple[str, ...] = ("",)) -> Column:
    """``text`` unless it is NULL or one of ``blanks``; then ``default``."""
    t = _c(text)
    return F.when(t.isNull() | t.isin(*blanks), F.lit(default)).otherwise(t)


def rounded_rating(rating: Column | str) -> Column:
    """Rating to one decimal, halves away from zero on the shortest decimal form."""
    return F.round(_c(rating), 1)


def rating_band(rounded: Column | str) -> Column:
    """'high' from 7, 'middle' from 5, else 'low' (missing ratings included)."""
    r = _c(rounded)
    return F.when(r >= 7, "high").when(r >= 5, "middle").otherwise("low")


def decade_label(decade_col: Column | str) -> Column:
    d = _c(decade_col)
    return F.when(d.isNull(), F.lit("N/A")).otherwise(F.concat(d.cast("string"), F.lit("s")))


def seasons_label(seasons: Column | str) -> Column:
    return F.coalesce(_c(seasons).cast("string"), F.lit("?"))
