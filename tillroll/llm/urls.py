"""Parse and canonicalise URLs using built-in column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only to track the traffic source.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"
_SCHEME, _HOST, _PATH, _QUERY = 1, 2, 3, 4


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _lower_ascii(_extract_url_part(url, _HOST))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, _PATH)


def canonicalise_url(url: Column) -> Column:
    """Normalise equivalent URLs to one canonical form; return null if there is no host.

    Lower-cases the scheme and host. Removes surrounding spaces, user info, a trailing dot in the
    host, the scheme's default port, the fragment and tracking parameters. Remaining parameters are
    sorted, and an empty path becomes `/`. The path's case and percent-encoding are preserved.
    """
    url = F.trim(url)
    scheme = _lower_ascii(_extract_url_part(url, _SCHEME))
    host = F.regexp_replace(extract_host(url), r"(?s)^.*@|\.(?=(:\d*)?\z)", "")
    origin = F.regexp_replace(
        F.concat(scheme, F.lit("://"), host),
        r"^(?:(http:.*):80|(https:.*):443|(.*):)\z",
        "$1$2$3",
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, _QUERY), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(origin, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
