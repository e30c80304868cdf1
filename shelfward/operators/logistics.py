"""Clean the manually maintained logistics sheets and deduplicate them to one row per key."""

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import mentioned_shipment_id, tracked_shipment_id
from shelfward.functions.sql import is_in
from shelfward.functions.text import clean_text, date_in, day_count, strip_whitespace
from shelfward.operators.relational import derive, deduplicate_by_key, aggregate_by
from shelfward.operators.settings import LogisticsSettings
from shelfward.vocabulary import LANE_KEY, LEGS, MILESTONES, NO, YES

MILESTONE_DATES = tuple(f"{milestone}_date" for milestone in MILESTONES)


def parse_standard_lanes(settings: LogisticsSettings) -> DataFrame:
    """Parse each lane's standard leg durations in days. Non-numeric values become null."""
    lanes = settings.rows.filter("sheet = 'lanes'").selectExpr(
        *(f"{clean_text(key)} AS {key}" for key in LANE_KEY),
        *(f"{day_count(leg)} AS {leg}" for leg in LEGS),
        "source_row",
    )
    return deduplicate_by_key(
        settings.resolve_aliases(lanes, "country", "carrier"), LANE_KEY
    )


def parse_tracking_log(tracking_log: DataFrame) -> DataFrame:
    """Clean the route columns and parse milestone dates, dropping rows without a shipment ID."""
    return tracking_log.selectExpr(
        f"{tracked_shipment_id('raw_id')} AS shipment_id",
        "source_row",
        f"{clean_text('carrier')} AS carrier",
        f"{clean_text('channel')} AS channel",
        *(
            f"{date_in(f'{milestone}_text')} AS {milestone}_date"
            for milestone in MILESTONES
        ),
    ).filter("shipment_id != ''")


def tracking_milestones(entries: DataFrame, settings: LogisticsSettings) -> DataFrame:
    """Return each shipment's first tracking entry, with the days between consecutive milestones."""
    first_entries = settings.resolve_aliases(
        deduplicate_by_key(entries, ["shipment_id"]), "carrier"
    )
    leg_durations = [
        f"datediff({end}, {start}) AS {leg}"
        for leg, start, end in zip(LEGS, MILESTONE_DATES, MILESTONE_DATES[1:])
    ]
    return first_entries.selectExpr(
        "shipment_id",
        "source_row",
        "carrier",
        "channel",
        *MILESTONE_DATES,
        *leg_durations,
    )


def parse_inspections(inspections: DataFrame) -> DataFrame:
    """Parse ``shipment_id``, ``answer`` and ``override_eta`` from the customs register."""
    return derive(
        inspections,
        shipment_id=mentioned_shipment_id("raw_id"),
        answer=strip_whitespace("include"),
        override_eta=date_in("override_text"),
    )


# Any "no" marks the shipment as held; the first "yes" with a date overrides its ETA.
INSPECTION_AGGREGATES = (
    f"bool_or(answer = '{NO}') AS held",
    f"""min_by(override_eta, source_row)
        FILTER (WHERE answer = '{YES}' AND override_eta IS NOT NULL) AS override_eta""",
)


def inspection_rules(inspections: DataFrame) -> DataFrame:
    """Return the customs ``held`` flag and ``override_eta`` for each inspected shipment."""
    valid_inspections = parse_inspections(inspections).filter(
        f"shipment_id IS NOT NULL AND {is_in('answer', [YES, NO])}"
    )
    return aggregate_by(valid_inspections, ["shipment_id"], *INSPECTION_AGGREGATES)
