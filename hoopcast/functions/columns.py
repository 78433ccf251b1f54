"""Scalar column expressions: URL, path and id parsing, labels and captions.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
Unparseable input gives NULL rather than an error (``try_`` functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "url_path",
    "url_origin",
    "season_from_url",
    "season_from_month_year",
    "season_folder",
    "school_id_from_href",
    "player_id_from_href",
    "game_id_from_href",
    "last_segment",
    "resolve_href",
    "venue_code",
    "label_column",
    "number",
    "probability_band",
    "band_label",
    "matchup_caption",
    "path_folder",
    "path_name",
    "season_from_folder",
    "date_from_name",
]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def url_path(url) -> Column:
    """The path of an absolute or relative URL, without its query."""
    u = _c(url)
    return F.coalesce(
        F.try_parse_url(u, F.lit("PATH")),
        F.regexp_extract(u, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1),
    )


def url_origin(url) -> Column:
    """Scheme and host of an absolute URL, e.g. ``https://host``."""
    u = _c(url)
    return F.concat(F.try_parse_url(u, F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url(u, F.lit("AUTHORITY")))


def season_from_url(url) -> Column:
    """All digits of the URL path read as one integer; NULL when there are none."""
    digits = F.regexp_replace(F.try_parse_url(_c(url), F.lit("PATH")), r"[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def season_from_month_year(month, year) -> Column:
    """A season is named by its ending year: ``year`` before November, else ``year + 1``."""
    m, y = _c(month), _c(year)
    return F.when(m >= 11, y + 1).otherwise(y).cast("int")


def season_folder(season) -> Column:
    """Box-document folder of a season: ``<season-1>_<season>``."""
    s = _c(season)
    return F.concat_ws("_", (s - 1).cast("string"), s.cast("string"))


def last_segment(path) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.element_at(F.split(_c(path), "/"), -1)


def school_id_from_href(href) -> Column:
    """School id of a ``/cbb/schools/<id>/<season>.html`` link: the second-last segment."""
    return F.try_element_at(F.split(url_path(href), "/"), F.lit(-2))


def player_id_from_href(href) -> Column:
    """Player id of a ``/cbb/players/<id>.html`` link: its last segment less ``.html``."""
    return F.regexp_replace(last_segment(url_path(href)), r"\.html$", "")


def game_id_from_href(href) -> Column:
    """Game id of a box-score link: the last segment up to its first dot."""
    return F.substring_index(last_segment(url_path(href)), ".", 1)


def resolve_href(page_url, href) -> Column:
    """Make ``href`` absolute against the page: scheme and host plus a rooted href."""
    h = _c(href)
    return F.when(h.startswith("/"), F.concat(url_origin(page_url), h)).otherwise(h)


def venue_code(text) -> Column:
    """Venue from the schedule cell: no text is H (home), ``@`` is A, anything else N."""
    t = _c(text)
    return F.when(t.isNull(), "H").when(t == "@", "A").otherwise("N")


def number(text) -> Column:
    """A decimal number written in digits, else NULL.

    A cast alone would also take ``12d``, ``NaN`` or ``Infinity`` for numbers.
    """
    t = _c(text)
    return F.when(~t.rlike("[A-Za-z]"), t.try_cast("double"))


def label_column(score1="score1", score2="score2") -> Column:
    """1 when the listing school outscored its opponent, else 0 (ties and NULLs are 0)."""
    return F.when(_c(score1) > _c(score2), 1).otherwise(0).cast("int")


def probability_band(p) -> Column:
    """Ten equal-width bands over [0, 1]; 1.0 falls in the top band."""
    return F.least(F.floor(_c(p) * 10), F.lit(9)).cast("int")


def band_label(band) -> Column:
    """``0-10%`` … ``90-100%`` for band 0 … 9."""
    b = _c(band)
    return F.concat((b * 10).cast("string"), F.lit("-"), (b * 10 + 10).cast("string"), F.lit("%"))


def matchup_caption(a, b, p) -> Column:
    """Hover caption ``<a> Vs <b>, Win Probability: <100p, 2 decimals>%``.

    Rounds half away from zero on the decimal value, then prints two decimals.
    """
    pct = F.format_string("%.2f", F.round(_c(p) * 100, 2))
    return F.concat(_c(a), F.lit(" Vs "), _c(b), F.lit(", Win Probability: "), pct, F.lit("%"))


def path_folder(path) -> Column:
    """First segment of a stored document path."""
    return F.split(_c(path), "/").getItem(0)


def path_name(path) -> Column:
    """Last segment of a stored document path."""
    return last_segment(path)


def season_from_folder(folder) -> Column:
    """Season of a ``<season-1>_<season>`` folder: its last four characters."""
    return F.right(_c(folder), F.lit(4)).try_cast("int")


def date_from_name(name) -> Column:
    """Game date of a document name: its first ten characters, NULL if not a date."""
    return F.try_to_date(F.substring(_c(name), 1, 10), "yyyy-MM-dd")
