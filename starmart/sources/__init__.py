"""Raw source scans with declared schemas."""

from starmart.sources.raw import RawSources, SourceSchemaError, read_source, source_scan, validate_schema
from starmart.sources.schemas import OPTIONAL, RAW_SCHEMAS, SOURCE_NAMES

__all__ = [
    "OPTIONAL",
    "RAW_SCHEMAS",
    "SOURCE_NAMES",
    "RawSources",
    "SourceSchemaError",
    "read_source",
    "source_scan",
    "validate_schema",
]
