"""Column expressions shared by the operators; every one is a native Spark expression."""

from marquee.functions.derived import (
    content_density,
    decade,
    in_decade_range,
    length_bucket,
    popularity_bucket,
    vote_quality,
)
from marquee.functions.display import (
    NO_GENRE_LABEL,
    UNKNOWN_NETWORK_LABEL,
    decade_label,
    label_or_default,
    rating_band,
    rounded_rating,
    seasons_label,
)
from marquee.functions.keys import parse_show_key
from marquee.functions.names import genre_column
from marquee.functions.vectors import cosine_distance, dot, norm, squared_distance

__all__ = [
    "NO_GENRE_LABEL",
    "UNKNOWN_NETWORK_LABEL",
    "content_density",
    "cosine_distance",
    "decade",
    "decade_label",
    "dot",
    "genre_column",
    "in_decade_range",
    "label_or_default",
    "length_bucket",
    "norm",
    "parse_show_key",
    "popularity_bucket",
    "rating_band",
    "rounded_rating",
    "seasons_label",
    "squared_distance",
    "vote_quality",
]
