"""Build features for the incident category classifier from raw CSV lines or typed reports."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    get,
    lit,
    max_by,
    replace,
    size,
    split,
    struct,
    when,
)

from tabml.functions.dates import (
    WEEKDAYS,
    calendar_parts,
    parse_date_time,
    weekend_flag,
)
from tabml.functions.numbers import is_finite, parse_decimal
from tabml.functions.text import (
    QUOTED_COMMA,
    count_char,
    line_rejection_reason,
    protect_quoted_commas,
    replace_tokens,
    split_fields,
)
from tabml.models.encoding import FeatureEncoder, FeatureLayout
from tabml.operators.histograms import with_frequency_rank
from tabml.operators.layout import spread, with_columns_no_pushdown
from tabml.operators.vocabulary import Vocabulary
from tabml.sources.lines import get_first_line
from tabml.sources.scratch import materialize

# Default field order of an incident file, used for streams and empty inputs.
DEFAULT_HEADER = "Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y"
UNLABELLED_HEADER = "Id,Dates,DayOfWeek,PdDistrict,Address,X,Y"
COORDINATES = ("x_coord", "y_coord")
LAYOUT = FeatureLayout(
    {"district": "district_num", "day_of_week": "day_of_week_num"},
    [*COORDINATES, "day_of_month", "month", "hr", "quarter", "weekend"],
)
FIELDS = ("line_id", "label", *LAYOUT.columns)


def read_header(lines: DataFrame) -> str:
    """Return the header line, or `DEFAULT_HEADER` if the input is empty."""
    return get_first_line(lines) or DEFAULT_HEADER


def _get_field(header: str, name: str) -> Column:
    field_names = header.replace('"', "").split(",")
    if name not in field_names:
        raise ValueError(f"the header {header!r} has no field {name}")
    return get("fields", field_names.index(name))


def _build_feature_columns(
    dates: Column, district: Column, weekday: Column, x: Column, y: Column
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the column expressions that require parsing and the inexpensive derived ones."""
    parsed = {"moment": parse_date_time(dates), "x_coord": x, "y_coord": y}
    derived = {
        "district": district,
        "day_of_week": weekday,
        "weekend": weekend_flag(weekday),
    }
    return parsed, {**derived, **calendar_parts(col("moment"))}


def repair_lines(lines: DataFrame, header: str) -> DataFrame:
    """Add `row_text` (the line with quoted commas masked), its `fields`, and a structural validation `status`."""
    line = col("line")
    repaired = with_columns_no_pushdown(lines, row_text=protect_quoted_commas(line))
    with_fields = with_columns_no_pushdown(
        repaired, fields=split_fields(col("row_text"))
    )
    rejection_reason = line_rejection_reason(
        line, line == header, size("fields"), len(header.rstrip(",").split(","))
    )
    return with_fields.withColumn("status", coalesce(rejection_reason, lit("ok")))


def label_lines(lines: DataFrame, header: str) -> DataFrame:
    """Apply `repair_lines` and add the `Category` field as `label`."""
    return repair_lines(lines, header).withColumn(
        "label", _get_field(header, "Category")
    )


class IncidentFieldExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that extracts the `LAYOUT` columns from the repaired lines in `row_text`.

    Fields are resolved by name. `status` is `ok`, `bad_date` or `bad_number`, unless `repair_lines` rejected the line.
    """

    header = Param(
        Params._dummy(),
        "header",
        "the header line that names the fields",
        TypeConverters.toString,
    )
    strict = Param(
        Params._dummy(),
        "strict",
        "fail on a missing column instead of passing the table on",
        TypeConverters.toBoolean,
    )

    def __init__(self, header: str = DEFAULT_HEADER, strict: bool = True) -> None:
        super().__init__()
        self._set(header=header, strict=strict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.getOrDefault(self.strict) and "row_text" not in dataset.columns:
            return dataset
        if not {"fields", "status"} <= set(dataset.columns):
            dataset = with_columns_no_pushdown(
                dataset, fields=split("row_text", ","), status=lit("ok")
            )
        header = self.getOrDefault(self.header)
        field_names = ("Dates", "PdDistrict", "DayOfWeek", "X", "Y")
        dates, district, weekday, x, y = (
            _get_field(header, name) for name in field_names
        )
        parsed, derived = _build_feature_columns(
            dates, district, weekday, parse_decimal(x), parse_decimal(y)
        )
        status = (
            when(col("status") != "ok", col("status"))
            .when(col("moment").isNull(), "bad_date")
            .when(col("x_coord").isNull() | col("y_coord").isNull(), "bad_number")
            .otherwise("ok")
        )
        return (
            with_columns_no_pushdown(dataset, **parsed)
            .withColumns({**derived, "status": status})
            .drop("moment")
        )


def parse_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Return every line with its `status` and, if `ok`, its `FIELDS` values. Streaming input requires `header`."""
    header = header or read_header(lines)
    return IncidentFieldExtractor(header).transform(label_lines(spread(lines), header))


def parse_unlabelled(lines: DataFrame) -> DataFrame:
    """Like `parse_lines`, for files with an `Id` field (returned as `id`) instead of a category."""
    header = get_first_line(lines) or UNLABELLED_HEADER
    repaired = repair_lines(spread(lines), header).withColumn(
        "id", _get_field(header, "Id")
    )
    return IncidentFieldExtractor(header).transform(repaired)


def split_valid_and_rejected(
    parsed: DataFrame, columns: Sequence[str] = FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Materialize the parsed lines once, and return `columns` for valid lines and the raw text for rejected ones."""
    raw_record = when(col("status") != "ok", struct("file_name", "line")).alias(
        "damaged"
    )
    materialized = materialize(
        parsed.filter("status not in ('header', 'empty')").select(
            *columns, "status", raw_record
        )
    )
    valid = materialized.filter("status = 'ok'")
    rejected = materialized.filter("status != 'ok'")
    return valid.select(*columns), rejected.select("line_id", "damaged.*", "status")


def prepare_to_stage(lines: DataFrame, stage: int) -> tuple[DataFrame, DataFrame]:
    """Run feature preparation up to `stage`, and return that stage's output and the rejected lines.

    Stage 0 or less returns labelled lines, 1 their fields, 2 adds the district index, 3 adds the weekday index, and any
    higher stage returns the label and the feature vector.
    """
    if stage <= 0:
        return split_valid_and_rejected(
            label_lines(spread(lines), read_header(lines)),
            ["line_id", "label", "row_text"],
        )
    incidents, rejected = split_valid_and_rejected(parse_lines(lines))
    if stage == 1:
        return incidents, rejected
    if stage <= 3:
        index_columns = dict(list(LAYOUT.indexed.items())[: stage - 1])
        return (
            Vocabulary.fit(incidents, list(index_columns)).encode(
                incidents, index_columns
            ),
            rejected,
        )
    return (
        _with_feature_vectors(incidents).select("line_id", "label", "features"),
        rejected,
    )


def _with_feature_vectors(incidents: DataFrame) -> DataFrame:
    nominal_slots = [slot for slot in LAYOUT.slots if slot not in COORDINATES]
    return FeatureEncoder.fit(LAYOUT, incidents).transform(incidents, nominal_slots)


def resume_preparation(
    labelled_lines: DataFrame, header: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a table with `label` and `row_text` into valid rows, with their fields and `features`, and rejected rows.

    Both outputs include `status` and pass through any additional input columns.
    """
    passthrough = [
        name
        for name in labelled_lines.columns
        if name not in ("row_text", "status", "fields", *LAYOUT.columns)
    ]
    parsed = IncidentFieldExtractor(header).transform(
        labelled_lines.select(*passthrough, "row_text")
    )
    rejected_text = when(col("status") != "ok", col("row_text")).alias("row_text")
    materialized = materialize(
        parsed.select(*passthrough, "status", rejected_text, *LAYOUT.columns)
    )
    vectors = _with_feature_vectors(materialized.filter("status = 'ok'")).select(
        *passthrough, "status", *LAYOUT.columns, "features"
    )
    return vectors, materialized.filter("status != 'ok'").drop(*LAYOUT.columns)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by `incident_id`, keeping the one with the latest `filed_at`."""
    latest_report = max_by(struct(*reports.columns), "filed_at")
    return (
        reports.groupBy("incident_id")
        .agg(latest_report.alias("report"))
        .select("report.*")
    )


def extract_report_features(reports: DataFrame) -> DataFrame:
    """Return each live feed `report` with a `status` and the same `LAYOUT` columns as parsing its raw line would give.

    The status is `bad_date`, `bad_number` or `ok`.
    """
    x, y = col("x"), col("y")
    district, weekday = (
        replace(name, lit(","), lit(QUOTED_COMMA))
        for name in ("pd_district", "day_of_week")
    )
    parsed, derived = _build_feature_columns(col("dates"), district, weekday, x, y)
    has_valid_coords = is_finite(x) & is_finite(y)
    status = (
        when(col("moment").isNull(), "bad_date")
        .when(~has_valid_coords, "bad_number")
        .otherwise("ok")
    )
    columns = {**derived, "status": status, "report": struct(*reports.columns)}
    return (
        with_columns_no_pushdown(reports, **parsed)
        .withColumns(columns)
        .select("report", *LAYOUT.columns, "status")
    )


def profile_field_counts(lines: DataFrame) -> DataFrame:
    """Compute histograms of the field counts `before` and `after` the weekday, for `raw` and `repaired` lines.

    The weekday is the only field identifiable by its value, so it shows which side contains extra commas. The `after`
    segment ends at a second weekday name, if there is one, and has 0 fields if the line contains no weekday.
    """
    # Lines never contain a newline, so it is a safe sentinel for the weekdays.
    marked = spread(lines).filter(~col("line").startswith("Dates"))
    marked = marked.select(replace_tokens(col("line"), WEEKDAYS, "\n").alias("raw"))
    stages = marked.withColumn("repaired", protect_quoted_commas(col("raw"))).unpivot(
        [], None, "stage", "text"
    )
    segments = stages.withColumn("segments", split("text", "\n", 3))
    sides = segments.select(
        "stage", get("segments", 0).alias("before"), get("segments", 1).alias("after")
    )
    field_count = coalesce(count_char(col("text"), ",") + 1, lit(0)).alias(
        "field_count"
    )
    histograms = (
        sides.unpivot("stage", None, "side", "text")
        .groupBy("stage", "side", field_count)
        .agg(count("*").alias("line_count"))
    )
    ranked = with_frequency_rank(
        materialize(histograms), ["stage", "side"], "line_count"
    )
    return ranked.withColumn("frequency_rank", col("frequency_rank").cast("int"))


def compute_category_distribution(incidents: DataFrame) -> DataFrame:
    """Compute each label's line count and share per district, three-hour bucket and weekend flag."""
    counts = incidents.groupBy(
        "district",
        col("quarter").cast("int").alias("quarter"),
        (col("weekend") == 1).alias("weekend"),
        "label",
    ).agg(count("*").alias("line_count"))
    district_time_window = Window.partitionBy("district", "quarter", "weekend")
    return counts.withColumn(
        "label_share",
        col("line_count") / F.sum("line_count").over(district_time_window),
    )


def predict_address_baseline(reports: DataFrame) -> DataFrame:
    """Predict each address's most frequent category, breaking ties lexicographically.

    Returns `label, prediction, reports` with one row per address and category, so frequent addresses do not cause skew.
    """
    non_null_reports = reports.filter("address is not null and category is not null")
    counts = non_null_reports.groupBy("address", col("category").alias("label")).agg(
        count("*").alias("reports")
    )
    frequency_window = Window.partitionBy("address").orderBy(desc("reports"), "label")
    return counts.select(
        "label", first("label").over(frequency_window).alias("prediction"), "reports"
    )
