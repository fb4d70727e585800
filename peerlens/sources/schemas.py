"""Explicit schemas for the input tables. Schema inference is never used."""

# Required columns of a published CSV file, in the publisher's order.
RAW_COLUMNS = (
    "rndrng_npi",
    "rndrng_prvdr_last_org_name",
    "rndrng_prvdr_first_name",
    "rndrng_prvdr_mi",
    "rndrng_prvdr_crdntls",
    "rndrng_prvdr_ent_cd",
    "rndrng_prvdr_st1",
    "rndrng_prvdr_st2",
    "rndrng_prvdr_city",
    "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_state_fips",
    "rndrng_prvdr_zip5",
    "rndrng_prvdr_ruca",
    "rndrng_prvdr_ruca_desc",
    "rndrng_prvdr_cntry",
    "rndrng_prvdr_type",
    "rndrng_prvdr_mdcr_prtcptg_ind",
    "hcpcs_cd",
    "hcpcs_desc",
    "hcpcs_drug_ind",
    "place_of_srvc",
    "tot_benes",
    "tot_srvcs",
    "tot_bene_day_srvcs",
    "avg_sbmtd_chrg",
    "avg_mdcr_alowd_amt",
    "avg_mdcr_pymt_amt",
    "avg_mdcr_stdzd_amt",
)

RAW_SCHEMA = (
    ", ".join(f"{name} string" for name in RAW_COLUMNS)
    + ", source_year int, source_file string, source_vintage string, ingested_at timestamp"
)

INPUT_SCHEMAS = {
    "raw_service_lines": RAW_SCHEMA,
    "deliveries": (
        "delivery_id bigint, source_year int, file_path string, vintage string, landed_at timestamp, "
        "resumed boolean, header_line string"
    ),
    "delivery_lines": "delivery_id bigint, line_no bigint, line_text string",
    "source_catalog": "source_year bigint, csv_location string, api_location string",
    "state_regions": "state_code string, state_name string, census_region string, census_division string",
    "payment_forecasts": "rendering_npi string, source_year int, predicted_payment double",
    "high_cost_scores": "rendering_npi string, source_year int, predicted_probability double",
    "slicer_selections": (
        "selection_id bigint, source_years array<int>, specialties array<string>, states array<string>, "
        "regions array<string>, provider_names array<string>, hcpcs_codes array<string>"
    ),
}
