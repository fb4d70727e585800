"""The cleaned layer: one typed row for every raw row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.functions.parsing import (
    blank_to_null,
    decoded,
    infinity_to_null,
    to_count,
    to_number,
    trim_spaces,
)
from peerlens.operators.panel import filter_latest_period
from peerlens.sources.inputs import create_literal_df
from peerlens.sources.schemas import RAW_SCHEMA

# The publisher suppresses lines with fewer beneficiaries than this.
SUPPRESSION_THRESHOLD = 11

# Labels for the publisher's one-letter codes.
ENTITY_TYPES = {"I": "Individual", "O": "Organization"}
PLACES_OF_SERVICE = {"F": "Facility", "O": "Non-facility (office)"}

LINE_KEY = ("rendering_npi", "hcpcs_code", "place_of_service", "source_year")

DETAIL_COLUMNS = (
    "rendering_npi",
    "source_year",
    "hcpcs_code",
    "hcpcs_description",
    "is_drug_code",
    "place_of_service",
    "total_beneficiaries",
    "total_services",
    "total_bene_day_services",
    "avg_submitted_charge",
    "avg_allowed_amt",
    "avg_payment_amt",
    "avg_standardized_amt",
    "est_total_payment",
    "is_near_suppression_threshold",
)


def service_lines(
    raw: DataFrame, suppression_threshold: int = SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Rename, trim, decode and cast a batch or stream of raw lines. No rows are dropped, merged or shuffled.

    Amounts are published as averages per service, so a line's payment is estimated as services times average
    payment. The estimate uses the published service count, which can be fractional; the count column is rounded.
    """
    # Compute expressions that are reused below only once.
    parsed = raw.selectExpr(
        "*",
        f"{trim_spaces('rndrng_prvdr_first_name')} AS first_name",
        f"{trim_spaces('rndrng_prvdr_mi')} AS initial",
        f"{trim_spaces('rndrng_prvdr_crdntls')} AS credentials",
        f"{trim_spaces('rndrng_prvdr_st1')} AS address1",
        f"{trim_spaces('rndrng_prvdr_st2')} AS address2",
        f"{to_number('rndrng_prvdr_ruca')} AS rurality",
        f"{to_number('tot_benes')} AS beneficiaries",
        f"{to_number('tot_srvcs')} AS services",
        f"{to_number('tot_bene_day_srvcs')} AS beneficiary_days",
        f"{to_number('avg_sbmtd_chrg')} AS charged",
        f"{to_number('avg_mdcr_alowd_amt')} AS allowed",
        f"{to_number('avg_mdcr_pymt_amt')} AS paid",
        f"{to_number('avg_mdcr_stdzd_amt')} AS standardized",
    )
    return parsed.selectExpr(
        f"{trim_spaces('rndrng_npi')} AS rendering_npi",
        "source_year",
        f"{decoded('rndrng_prvdr_ent_cd', ENTITY_TYPES)} AS provider_entity_type",
        f"{trim_spaces('rndrng_prvdr_last_org_name')} AS provider_last_or_org_name",
        f"{blank_to_null('first_name')} AS provider_first_name",
        f"{blank_to_null('initial')} AS provider_middle_initial",
        f"{blank_to_null('credentials')} AS provider_credentials",
        f"{trim_spaces('rndrng_prvdr_type')} AS provider_specialty",
        "rndrng_prvdr_mdcr_prtcptg_ind = 'Y' AS is_participating",
        f"{blank_to_null('address1')} AS provider_address_line1",
        f"{blank_to_null('address2')} AS provider_address_line2",
        f"{trim_spaces('rndrng_prvdr_city')} AS provider_city",
        f"upper({trim_spaces('rndrng_prvdr_state_abrvtn')}) AS provider_state",
        f"{trim_spaces('rndrng_prvdr_state_fips')} AS provider_state_fips",
        f"{trim_spaces('rndrng_prvdr_zip5')} AS provider_zip5",
        f"{infinity_to_null('rurality')} AS provider_ruca_code",
        f"{trim_spaces('rndrng_prvdr_ruca_desc')} AS provider_ruca_desc",
        f"{trim_spaces('rndrng_prvdr_cntry')} AS provider_country",
        f"{trim_spaces('hcpcs_cd')} AS hcpcs_code",
        f"{trim_spaces('hcpcs_desc')} AS hcpcs_description",
        "hcpcs_drug_ind = 'Y' AS is_drug_code",
        f"{decoded('place_of_srvc', PLACES_OF_SERVICE)} AS place_of_service",
        f"{to_count('beneficiaries')} AS total_beneficiaries",
        f"{to_count('services')} AS total_services",
        f"{to_count('beneficiary_days')} AS total_bene_day_services",
        f"{infinity_to_null('charged')} AS avg_submitted_charge",
        f"{infinity_to_null('allowed')} AS avg_allowed_amt",
        f"{infinity_to_null('paid')} AS avg_payment_amt",
        f"{infinity_to_null('standardized')} AS avg_standardized_amt",
        f"{infinity_to_null('services')} * {infinity_to_null('paid')} AS est_total_payment",
        f"{to_count('beneficiaries')} < {suppression_threshold} AS is_near_suppression_threshold",
        "source_file",
        "source_vintage",
        "ingested_at",
    )


def cleaned_schema(spark: SparkSession) -> StructType:
    """Return the schema of `service_lines`, for reading a stored copy that is partitioned or empty."""
    return service_lines(create_literal_df(spark, [], RAW_SCHEMA)).schema


def provider_service_latest(lines: DataFrame) -> DataFrame:
    """Return line-level detail for the latest loaded year, for drill-through in reports."""
    return filter_latest_period(lines.selectExpr(*DETAIL_COLUMNS), "source_year")
