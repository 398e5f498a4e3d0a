"""URL parsing: extract the host, path, registered domain and public suffix."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotterlake.llm.expressions import large_literal, let

# Common multi-label suffixes under which anyone can register a name. Every top-level domain is also a public suffix.
PUBLIC_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.co
    com.hk com.mx com.my com.pl com.sg com.tr com.tw com.ua com.vn edu.au edu.br edu.cn github.io gov.au gov.br gov.cn
    gov.in gov.uk ne.jp net.au net.br net.cn or.jp org.au org.br org.cn org.uk wordpress.com""".split()
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NUMERIC_ADDRESS = r"^([0-9.]+|\[.*\])\z"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, 1
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to a ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, 2
    )


def host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's suffixes, shortest first, from its last label up to the whole host or ``max_labels`` labels."""

    def build_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    return let(F.split(host, r"\."), build_suffixes)


def parse_registered_domain(
    host: Column, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return a struct of the host's longest public ``suffix`` and registered ``domain`` (the suffix plus one label).

    User info, port and a trailing dot are ignored. An IP address is its own domain, with an empty suffix.
    """
    name = F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    known_suffixes = large_literal(sorted(public_suffixes), "array<string>")
    max_labels = max((suffix.count(".") for suffix in public_suffixes), default=0) + 2

    def match_domain(candidates: Column) -> Column:
        suffix = F.coalesce(
            F.try_element_at(F.array_intersect(candidates, known_suffixes), F.lit(-1)),
            candidates[0],
        )
        domain = F.coalesce(
            F.get(candidates, F.array_position(candidates, suffix).cast("int")), suffix
        )
        return F.struct(domain.alias("domain"), suffix.alias("suffix"))

    ip_domain = F.struct(name.alias("domain"), F.lit("").alias("suffix"))
    return F.when(name.rlike(_NUMERIC_ADDRESS), ip_domain).otherwise(
        let(host_suffixes(name, max_labels), match_domain)
    )
