"""Loading of custom, deployment-specific layouts, plus an example to use as a template."""

import json
import pkgutil
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, transform

from gigboard.layouts.base import Layout, single_show
from gigboard.layouts.designs import design_layout
from gigboard.layouts.learnt import FieldRule, build_learnt_layout
from gigboard.markup import Each, First, Match


def named_layout(option: str) -> tuple[str, Layout]:
    """Resolve `NAME=module:ATTRIBUTE` or `NAME=rules.json` (a local file of learnt rules) to `(name, layout)`."""
    name, target = option.split("=", 1)
    if target.endswith(".json"):
        rules = json.loads(Path(target).read_text("utf-8"))
        if "design" in rules:
            return name, design_layout(rules["design"])
        return name, build_learnt_layout(
            **{field: FieldRule(**rule) for field, rule in rules.items()}
        )
    layout = pkgutil.resolve_name(target)
    if not isinstance(layout, Layout):
        raise ValueError(f"{target} is not a Layout.")
    return name, layout


def _parse_plain_table(rows: Column) -> Column:
    data_rows = F.filter(rows, lambda cells: array_size(cells) > 0)
    return transform(
        data_rows,
        lambda cells: single_show(get(cells, 0), get(cells, 1), get(cells, 2)),
    )


# Example layout: reads a date, time and title from each row of the first `table.shows`.
PLAIN_TABLE = Layout(
    markup=First(
        Match("table", has_class="shows"), Each(Match("tr"), Each(Match("td")))
    ),
    days=_parse_plain_table,
)
