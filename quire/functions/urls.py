"""URL parsing, resolution and canonicalisation as Spark column expressions.

``try_parse_url`` gives NULL for URLs holding a space and keeps host case,
so URLs are split with the generic RFC 3986 (appendix B) pattern instead.
One regex pass turns a URL into an array of its parts; the DataFrame
helpers (``with_canonical``, ``with_resolved``) keep that array in its own
projection, so each URL is split once however often its parts are used.
Everything stays JVM-side: regular expressions, ``split``, ``array_sort``
and the ``aggregate`` higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ustrip

# Groups: 1 scheme, 2 "//" + authority, 3 authority, 4 path, 5 "?" + query,
# 6 query, 7 "#" + fragment.  A scheme must have RFC 3986 syntax.
URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?\z"
_SEP = "\u0001"
SCHEME, SLASHED_AUTHORITY, AUTHORITY, PATH, QUERY_PART, QUERY, FRAGMENT_PART = range(7)

_PRINTABLE_RUN = r"[\x{20}-\x{7E}]+|[^\x{20}-\x{7E}]+"
_HOST = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def url_parts(url: Column) -> Column:
    """Array of a URL's seven parts (see the group list above), from one regex pass."""
    template = _SEP.join(f"${i}" for i in range(1, 8))
    return F.split(F.regexp_replace(url, URL_PARTS, template), _SEP, -1)


def host_of(url: Column) -> Column:
    """Host of a URL, lower-cased, without user info or port; '' when it has none."""
    return F.lower(F.regexp_extract(ustrip(url), _HOST, 1))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 for absolute paths; other paths are returned as is.

    A trailing '.' or '..' leaves a trailing slash, which is arranged by
    appending an empty segment before folding the segments into a stack.
    """
    segs = F.split(path, "/", -1)
    segs = F.when(F.element_at(segs, -1).isin(".", ".."), F.concat(segs, F.array(F.lit("")))).otherwise(segs)
    tail = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    empty = F.array().cast("array<string>")

    def step(acc: Column, s: Column) -> Column:
        return (
            F.when(s == ".", acc)
            .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .otherwise(F.concat(acc, F.array(s)))
        )

    folded = F.concat(F.lit("/"), F.array_join(F.aggregate(tail, empty, step), "/"))
    return F.when(path.startswith("/") & path.rlike(r"(^|/)\.\.?(/|$)"), folded).otherwise(path)


def with_resolved(df: DataFrame, href: str, base: str, out: str) -> DataFrame:
    """Add ``out``: ``href`` resolved against the absolute URL ``base`` (RFC 3986 section 5.2.2).

    A reference that already has a scheme is returned unchanged.
    """
    d = df.withColumn("_rp", url_parts(F.col(href))).withColumn("_bp", url_parts(F.col(base)))
    r = F.col("_rp")
    b = F.col("_bp")
    r_auth = r[SLASHED_AUTHORITY] != ""
    r_path = r[PATH]
    b_path = b[PATH]
    merged = F.when((b[SLASHED_AUTHORITY] != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_replace(b_path, r"[^/]*$", ""), r_path)
    )
    keeps_base_path = ~r_auth & (r_path == "")
    path = F.when(r_auth, r_path).when(r_path == "", b_path).when(r_path.startswith("/"), r_path).otherwise(merged)
    d = d.withColumn("_path", path)
    d = d.withColumn("_path", F.when(keeps_base_path, F.col("_path")).otherwise(remove_dot_segments(F.col("_path"))))
    authority = F.when(r_auth, r[SLASHED_AUTHORITY]).otherwise(b[SLASHED_AUTHORITY])
    query = F.when(keeps_base_path & (r[QUERY_PART] == ""), b[QUERY_PART]).otherwise(r[QUERY_PART])
    resolved = F.when(r[SCHEME] != "", F.col(href)).otherwise(
        F.concat(b[SCHEME], F.lit(":"), authority, F.col("_path"), query, r[FRAGMENT_PART])
    )
    return d.withColumn(out, resolved).drop("_rp", "_bp", "_path")


def resolve_many(hrefs: Column, base_parts: Column) -> Column:
    """Array of struct(href, url): each href resolved against one base (given as ``url_parts``).

    The work runs inside chained ``transform`` calls, each stage keeping its
    intermediate values in a struct, so every href is split once.  Exploding
    the result gives ``url`` as a generator output: later filters and joins
    reference it as a plain column instead of inlining the resolution.
    """
    b = base_parts
    split = F.transform(hrefs, lambda h: F.struct(h.alias("href"), url_parts(h).alias("p")))

    def target_path(s: Column) -> Column:
        r = s["p"]
        r_path = r[PATH]
        b_path = b[PATH]
        merged = F.when((b[SLASHED_AUTHORITY] != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
            F.concat(F.regexp_replace(b_path, r"[^/]*$", ""), r_path)
        )
        return (
            F.when(r[SLASHED_AUTHORITY] != "", r_path)
            .when(r_path == "", b_path)
            .when(r_path.startswith("/"), r_path)
            .otherwise(merged)
        )

    staged = F.transform(split, lambda s: F.struct(s["href"].alias("href"), s["p"].alias("p"), target_path(s).alias("path")))

    def assemble(s: Column) -> Column:
        r = s["p"]
        r_auth = r[SLASHED_AUTHORITY] != ""
        keeps_base_path = ~r_auth & (r[PATH] == "")
        path = F.when(keeps_base_path, s["path"]).otherwise(remove_dot_segments(s["path"]))
        authority = F.when(r_auth, r[SLASHED_AUTHORITY]).otherwise(b[SLASHED_AUTHORITY])
        query = F.when(keeps_base_path & (r[QUERY_PART] == ""), b[QUERY_PART]).otherwise(r[QUERY_PART])
        url = F.when(r[SCHEME] != "", s["href"]).otherwise(
            F.concat(b[SCHEME], F.lit(":"), authority, path, query, r[FRAGMENT_PART])
        )
        return F.struct(s["href"].alias("href"), url.alias("url"))

    return F.transform(staged, assemble)


def percent_encode_non_printable(s: Column) -> Column:
    """Percent-encode, as upper-case UTF-8 bytes, every character outside U+0020-U+007E."""
    tokens = F.regexp_extract_all(s, F.lit(_PRINTABLE_RUN), F.lit(0))
    encoded = F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(t.rlike(r"^[\x{20}-\x{7E}]"), t).otherwise(
                F.regexp_replace(F.hex(F.encode(t, "UTF-8")), "(..)", "%$1")
            ),
        ),
        "",
    )
    return F.when(s.rlike(r"^[\x{20}-\x{7E}]*\z"), s).otherwise(encoded)


_AUTHORITY_PARTS = r"(?s)^(.*@)?(.*?)((?::[0-9]*)*)\z"


def _authority_parts(authority: Column) -> Column:
    """[user info with '@', host, port part] of an authority, from one regex pass.

    The port part is the whole trailing run of ':digits' groups ('h:80:' has
    host 'h'); its last digit run is the port.
    """
    return F.split(F.regexp_replace(authority, _AUTHORITY_PARTS, f"$1{_SEP}$2{_SEP}$3"), _SEP, -1)


def _canonical_pieces(p: Column, a: Column, path: Column) -> Column:
    """Assemble a canonical URL from URL parts ``p``, authority parts ``a`` and the path to encode."""
    scheme = F.lower(p[SCHEME])
    port = F.regexp_extract(a[2], r"([0-9]+)[^0-9]*$", 1)
    default_port = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    authority = F.concat(a[0], F.lower(a[1]), F.when(default_port, F.lit("")).otherwise(F.concat(F.lit(":"), port)))
    query = F.array_join(F.array_sort(F.split(percent_encode_non_printable(p[QUERY]), "&", -1)), "&")
    # Dropping a fragment can leave white space at the end; removing it again
    # keeps the form stable under a second canonicalisation.
    return ustrip(
        F.concat(
            F.when(p[SCHEME] != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
            F.when(p[SLASHED_AUTHORITY] != "", F.concat(F.lit("//"), authority)).otherwise(F.lit("")),
            percent_encode_non_printable(path),
            F.when(p[QUERY_PART] != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        )
    )


def _path_or_root(p: Column) -> Column:
    return F.when((p[SLASHED_AUTHORITY] != "") & (p[PATH] == ""), F.lit("/")).otherwise(p[PATH])


def canonical_url(url: Column) -> Column:
    """Canonical spelling of a request URL, so spellings of one request compare equal.

    Surrounding white space removed; scheme and host lower-cased; the default
    port and the fragment dropped; an empty path becomes '/'; characters
    outside printable ASCII in path and query percent-encoded (existing
    escapes kept); query pieces split on '&' and sorted by code point.
    Path case, trailing slash, scheme and parameter values stay significant.
    Canonicalising a canonical URL gives it back.

    This single-expression form suits small inputs; ``with_canonical`` splits
    each URL once and is the one to use on large tables.
    """
    p = url_parts(ustrip(url))
    return _canonical_pieces(p, _authority_parts(p[AUTHORITY]), _path_or_root(p))


def with_canonical(df: DataFrame, url: str = "url", out: str = "canonical_url") -> DataFrame:
    """Add ``out``, the canonical form of column ``url`` (see ``canonical_url``).

    The URL parts, authority parts and path are each computed once, in
    their own projection, before the canonical string is assembled.
    """
    d = df.withColumn("_cp", url_parts(ustrip(F.col(url))))
    d = d.withColumn("_ca", _authority_parts(F.col("_cp")[AUTHORITY])).withColumn("_cpath", _path_or_root(F.col("_cp")))
    return d.withColumn(out, _canonical_pieces(F.col("_cp"), F.col("_ca"), F.col("_cpath"))).drop("_cp", "_ca", "_cpath")


def fingerprint(canonical: Column) -> Column:
    """40-character hex digest of a canonical URL (all requests are body-less GETs)."""
    return F.sha1(F.encode(canonical, "UTF-8"))
