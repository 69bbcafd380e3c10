"""Job configuration: data paths, capture selection filters and sample tiers."""

import os
from collections.abc import Iterable
from dataclasses import dataclass, fields
from typing import Self

import yaml

from crawlframe.operators.sampling import DEFAULT_SEED
from crawlframe.operators.selection import Selection

# Accepted aliases for keys in a paths config.
_PATH_ALIASES = {"cc_index_parquet": "index", "cc_warc_base_https": "archive_base"}

_FILTER_KEYS = frozenset(
    {"fetch_status", "include_https_only", "min_content_length", "exclude_querystrings"}
)


@dataclass(frozen=True)
class Paths:
    """Input paths shared by all runs in a deployment.

    ``archive_base`` is a URL or a directory. ``staged_files`` is a table whose ``warc_filename``
    column lists the files in that directory; if set, the end-to-end jobs select only captures in those
    files. If ``stop_words`` is unset, Spark's built-in lists are used. If ``host_suffixes`` is unset,
    the registered domain is the last two labels of the host.
    """

    index: str | None = None
    archive_base: str | None = None
    staged_files: str | None = None
    stop_words: str | None = None
    host_suffixes: str | None = None

    @classmethod
    def load(cls, config_file: str) -> Self:
        """Load a YAML paths config. Unknown keys are ignored, so other tools can share the file."""
        entries = {
            _PATH_ALIASES.get(key, key): value
            for key, value in _read_yaml_config(config_file).items()
        }
        return cls(
            **{
                field.name: expand_path(entries[field.name])
                for field in fields(cls)
                if entries.get(field.name)
            }
        )

    def required(self, name: str) -> str:
        """Return the named path, or raise ``ValueError`` if it is not configured."""
        if not getattr(self, name):
            raise ValueError(f"the paths config has no {name}")
        return getattr(self, name)


def load_selection(config_file: str) -> Selection:
    """Load a YAML crawl config. ``crawl_id`` is required to avoid selecting the whole index by accident."""
    config = _read_yaml_config(config_file)
    filters = config.get("filters") or {}
    if not config.get("crawl_id"):
        raise ValueError(f"{config_file} has no crawl_id")
    if unknown_keys := filters.keys() - _FILTER_KEYS:
        raise ValueError(f"{config_file} has unknown filters: {sorted(unknown_keys)}")
    return Selection(
        crawls=_to_tuple(config["crawl_id"], str),
        tlds=_to_tuple(config.get("tlds"), str),
        content_types=_to_tuple(config.get("content_types", "text/html"), str),
        statuses=_to_tuple(filters.get("fetch_status"), int),
        https_only=bool(filters.get("include_https_only")),
        min_length=int(filters.get("min_content_length") or 0),
        exclude_query_strings=bool(filters.get("exclude_querystrings")),
        sample_fraction=float(config.get("sample_fraction") or 0),
        max_records=int(config.get("max_records") or 0),
        seed=int(config.get("seed", DEFAULT_SEED)),
    )


def parse_tiers(
    specs: Iterable[str], size: type[int] | type[float] = int
) -> dict[str, int | float]:
    """Parse tier specs of the form ``name=count``, or ``name=fraction`` when ``size=float``."""
    tiers = {}
    for spec in specs:
        name, _, value = spec.partition("=")
        if (
            not name
            or "/" in name
            or name in tiers
            or not value.replace(".", "", size is float).isdecimal()
        ):
            raise ValueError(
                f"a tier is written as name=count, with a name of its own, not as {spec!r}"
            )
        tiers[name] = size(value)
    if not tiers:
        raise ValueError("no tier is given")
    return tiers


def expand_path(path: str) -> str:
    """Expand ``~`` and environment variables in a path."""
    return os.path.expanduser(os.path.expandvars(path))


def _read_yaml_config(config_file: str) -> dict:
    with open(expand_path(str(config_file)), "rb") as file:
        config = yaml.safe_load(file) or {}
    if not isinstance(config, dict):
        raise ValueError(f"{config_file} is not a mapping of settings")
    return config


def _to_tuple(value: object, item_type: type) -> tuple:
    values = value if isinstance(value, list) else [value] if value else []
    return tuple(map(item_type, values))
