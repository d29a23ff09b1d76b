"""Apply selectors to a DataFrame of pages using `mapInArrow`."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from gigboard.markup import cells, outline, selectors
from gigboard.markup.outline import PAGE, Outline
from gigboard.markup.selectors import Selector

# Pickle these small modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(outline)
cloudpickle.register_pickle_by_value(selectors)


def is_html(body: Column) -> Column:
    """Return whether an archived body is markup rather than JSON or plain text."""
    return body.startswith("<")


def select_markup(
    pages: DataFrame,
    named_selectors: Mapping[str, Selector],
    body: str = "body",
    choice: Column | None = None,
) -> DataFrame:
    """Replace the `body` column with one column per selector, keeping one row per page.

    Each page is parsed once, regardless of the number of selectors. If `choice` is given, it names the selector to
    apply to each row and the other selector columns are null, so pages with different layouts can be processed in a
    single pass. A null body yields nulls.
    """
    passthrough_fields = [field for field in pages.schema if field.name != body]
    output_schema = StructType(
        passthrough_fields
        + [
            StructField(name, selector.data_type())
            for name, selector in named_selectors.items()
        ]
    )
    arrow_types = {
        name: to_arrow_type(selector.data_type())
        for name, selector in named_selectors.items()
    }
    column_names = output_schema.names
    apply_all = choice is None

    def apply_selectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, bodies, choices = batch.columns
            values = {name: [None] * batch.num_rows for name in named_selectors}
            for row, (content, selector_name) in enumerate(
                zip(bodies, choices.to_pylist())
            ):
                if content.is_valid and selector_name is not None:
                    text = content.as_py().decode("utf-8", "replace")
                    active_selectors = (
                        named_selectors
                        if apply_all
                        else {selector_name: named_selectors[selector_name]}
                    )
                    page = Outline(
                        text
                        if any(
                            selector.needs(text)
                            for selector in active_selectors.values()
                        )
                        else ""
                    )
                    for name, selector in active_selectors.items():
                        values[name][row] = selector.read(page, PAGE)
            columns += [
                pa.array(values[name], arrow_types[name]) for name in named_selectors
            ]
            yield pa.RecordBatch.from_arrays(columns, column_names)

    input_df = pages.select(
        *(field.name for field in passthrough_fields),
        col(body).cast("binary"),
        (lit("") if apply_all else choice).alias("_choice"),
    )
    return input_df.mapInArrow(apply_selectors, output_schema)
