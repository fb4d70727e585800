WITH stripped AS (
    SELECT regexp_replace(COLUMNS('npi|name|_mi$|crdntls|_st[12]|city|_state_|zip5|_desc|cntry|_type|hcpcs_cd'),
                          '^\p{Zs}+|\p{Zs}+$', '', 'g'),
           try_cast(regexp_extract(COLUMNS('^tot_|^avg_|_ruca$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE),
           COLUMNS('ent_cd|_ind$|place_of_srvc|^source_|ingested_at')
    FROM raw_service_lines
),
finite AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^tot_|^avg_|_ruca$')),
           nullif(nullif(COLUMNS('^tot_|^avg_|_ruca$'), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM stripped
)
SELECT rendering_npi: rndrng_npi,
       source_year,
       provider_entity_type: coalesce(
           MAP {'I': 'Individual', 'O': 'Organization'}[rndrng_prvdr_ent_cd], rndrng_prvdr_ent_cd),
       provider_last_or_org_name: rndrng_prvdr_last_org_name,
       provider_first_name: nullif(rndrng_prvdr_first_name, ''),
       provider_middle_initial: nullif(rndrng_prvdr_mi, ''),
       provider_credentials: nullif(rndrng_prvdr_crdntls, ''),
       provider_specialty: rndrng_prvdr_type,
       is_participating: rndrng_prvdr_mdcr_prtcptg_ind = 'Y',
       provider_address_line1: nullif(rndrng_prvdr_st1, ''),
       provider_address_line2: nullif(rndrng_prvdr_st2, ''),
       provider_city: rndrng_prvdr_city,
       provider_state: upper(rndrng_prvdr_state_abrvtn),
       provider_state_fips: rndrng_prvdr_state_fips,
       provider_zip5: rndrng_prvdr_zip5,
       provider_ruca_code: rndrng_prvdr_ruca,
       provider_ruca_desc: rndrng_prvdr_ruca_desc,
       provider_country: rndrng_prvdr_cntry,
       hcpcs_code: hcpcs_cd,
       hcpcs_description: hcpcs_desc,
       is_drug_code: hcpcs_drug_ind = 'Y',
       place_of_service: coalesce(MAP {'F': 'Facility', 'O': 'Non-facility (office)'}[place_of_srvc], place_of_srvc),
       total_beneficiaries: try_cast(round(tot_benes) AS INT),
       total_services: try_cast(round(tot_srvcs) AS INT),
       total_bene_day_services: try_cast(round(tot_bene_day_srvcs) AS INT),
       avg_submitted_charge: avg_sbmtd_chrg,
       avg_allowed_amt: avg_mdcr_alowd_amt,
       avg_payment_amt: avg_mdcr_pymt_amt,
       avg_standardized_amt: avg_mdcr_stdzd_amt,
       est_total_payment: tot_srvcs * avg_mdcr_pymt_amt,
       is_near_suppression_threshold: total_beneficiaries < 11,
       source_file, source_vintage, ingested_at
FROM finite
