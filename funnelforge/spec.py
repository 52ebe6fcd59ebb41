"""Funnel definition and the text schemas of the raw inputs.

A funnel is an ordered list of steps.  Every operator derives its column
expressions from a :class:`FunnelSpec`, so a funnel with other steps or
labels needs no new operator code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Step:
    flag: str  # boolean column: the visitor reached this step
    date: str  # date column: the day the step was reached
    stage: str  # funnel_stage label when this is the deepest step reached
    count_name: str  # name of the step's count in overview tables


@dataclass(frozen=True)
class Transition:
    name: str  # label of the move from the previous step (also dropped_at)
    gap: str  # day-gap column from the previous step's date
    rate: str  # step rate column in overview tables
    gap_key: str  # short name used in time-to-convert column names


@dataclass(frozen=True)
class FunnelSpec:
    steps: tuple[Step, ...]
    transitions: tuple[Transition, ...]  # transitions[i] leads into steps[i + 1]
    overall_rate: str = "pct_overall_conversion"

    def __post_init__(self) -> None:
        if len(self.transitions) != len(self.steps) - 1:
            raise ValueError("a funnel needs exactly one transition between consecutive steps")

    @property
    def first(self) -> Step:
        return self.steps[0]

    @property
    def last(self) -> Step:
        return self.steps[-1]


# The four steps of the subscription funnel: landing visit, signup, trial, payment.
DEFAULT_FUNNEL = FunnelSpec(
    steps=(
        Step("visited", "landing_date", "visited", "total_visitors"),
        Step("signed_up", "signup_date", "signed_up", "total_signups"),
        Step("started_trial", "trial_date", "trialing", "total_trials"),
        Step("converted_paid", "paid_date", "converted", "total_paid"),
    ),
    transitions=(
        Transition("visit_to_signup", "time_to_signup_days", "pct_visit_to_signup", "visit_to_signup"),
        Transition("signup_to_trial", "time_to_trial_days", "pct_signup_to_trial", "signup_to_trial"),
        Transition("trial_to_paid", "time_to_paid_days", "pct_trial_to_paid", "trial_to_paid"),
    ),
)

# The 17 text columns of a raw visitor record, in file order.
FUNNEL_RECORD_COLUMNS = (
    "event_id",
    "visitor_id",
    "partner_id",
    "channel",
    "country",
    "device",
    "landing_date",
    "visited",
    "signed_up",
    "signup_date",
    "started_trial",
    "trial_date",
    "converted_paid",
    "paid_date",
    "visit_to_signup",
    "signup_to_trial",
    "trial_to_paid",
)
FUNNEL_DATE_COLUMNS = ("landing_date", "signup_date", "trial_date", "paid_date")
FUNNEL_FLAG_COLUMNS = (
    "visited",
    "signed_up",
    "started_trial",
    "converted_paid",
    "visit_to_signup",
    "signup_to_trial",
    "trial_to_paid",
)
DIMENSION_COLUMNS = ("partner_id", "channel", "country", "device")

FUNNEL_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FUNNEL_RECORD_COLUMNS])
FUNNEL_UPDATE_SCHEMA = T.StructType(
    list(FUNNEL_TEXT_SCHEMA.fields) + [T.StructField("extracted_at", T.TimestampType(), True)]
)
AB_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("visitor_id", "test_name", "variant", "converted")]
)
WEB_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("visitor_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("received_ts", T.TimestampType(), True),
        T.StructField("partner_id", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("page_path", T.StringType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)
WEB_EVENT_COLUMNS = tuple(f.name for f in WEB_EVENT_SCHEMA.fields)

EXPOSURE_SCHEMA = T.StructType(
    [
        T.StructField("exposure_id", T.LongType(), True),
        T.StructField("visitor_id", T.StringType(), True),
        T.StructField("test_name", T.StringType(), True),
        T.StructField("variant", T.StringType(), True),
        T.StructField("exposed_at", T.TimestampType(), True),
    ]
)
CHARGE_SCHEMA = T.StructType(
    [
        T.StructField("charge_id", T.LongType(), True),
        T.StructField("event_id", T.LongType(), True),
        T.StructField("charged_at", T.TimestampType(), True),
        T.StructField("amount_cents", T.LongType(), True),
    ]
)
