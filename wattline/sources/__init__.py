"""Reading raw inputs, storing result tables and exporting them."""

from wattline.sources.export import export_table, read_export
from wattline.sources.readers import (
    InputPaths,
    align_to_schema,
    read_buildings,
    read_meter_readings,
    read_weather,
    union_months,
)
from wattline.sources.tables import TableStore

__all__ = [
    "InputPaths",
    "TableStore",
    "align_to_schema",
    "export_table",
    "read_buildings",
    "read_export",
    "read_meter_readings",
    "read_weather",
    "union_months",
]
