"""Column names derived from labels."""

import re

_NON_ALNUM = re.compile(r"[^0-9a-z]+")


def genre_column(label: str) -> str:
    """genre_<label>: lower-cased, each run of non-alphanumerics as one '_'."""
    slug = _NON_ALNUM.sub("_", label.lower()).strip("_")
    return f"genre_{slug}"
