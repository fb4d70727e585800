-- uses: split_lines, check_deliveries
WITH last_accepted AS (
    SELECT delivery_id, source_year, source_file, source_vintage: coalesce(vintage, 'unknown')
    FROM deliveries JOIN check_deliveries USING (delivery_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) = 1
),
records AS (
    SELECT last_accepted.*, names: header.fields, cells: [nullif(field, '') FOR field IN line.fields]
    FROM last_accepted
    JOIN split_lines header USING (delivery_id)
    JOIN split_lines line USING (delivery_id)
    WHERE header.line_no IS NULL AND line.line_no IS NOT NULL
)
SELECT rndrng_npi: cells[list_position(names, 'rndrng_npi')],
       rndrng_prvdr_last_org_name: cells[list_position(names, 'rndrng_prvdr_last_org_name')],
       rndrng_prvdr_first_name: cells[list_position(names, 'rndrng_prvdr_first_name')],
       rndrng_prvdr_mi: cells[list_position(names, 'rndrng_prvdr_mi')],
       rndrng_prvdr_crdntls: cells[list_position(names, 'rndrng_prvdr_crdntls')],
       rndrng_prvdr_ent_cd: cells[list_position(names, 'rndrng_prvdr_ent_cd')],
       rndrng_prvdr_st1: cells[list_position(names, 'rndrng_prvdr_st1')],
       rndrng_prvdr_st2: cells[list_position(names, 'rndrng_prvdr_st2')],
       rndrng_prvdr_city: cells[list_position(names, 'rndrng_prvdr_city')],
       rndrng_prvdr_state_abrvtn: cells[list_position(names, 'rndrng_prvdr_state_abrvtn')],
       rndrng_prvdr_state_fips: cells[list_position(names, 'rndrng_prvdr_state_fips')],
       rndrng_prvdr_zip5: cells[list_position(names, 'rndrng_prvdr_zip5')],
       rndrng_prvdr_ruca: cells[list_position(names, 'rndrng_prvdr_ruca')],
       rndrng_prvdr_ruca_desc: cells[list_position(names, 'rndrng_prvdr_ruca_desc')],
       rndrng_prvdr_cntry: cells[list_position(names, 'rndrng_prvdr_cntry')],
       rndrng_prvdr_type: cells[list_position(names, 'rndrng_prvdr_type')],
       rndrng_prvdr_mdcr_prtcptg_ind: cells[list_position(names, 'rndrng_prvdr_mdcr_prtcptg_ind')],
       hcpcs_cd: cells[list_position(names, 'hcpcs_cd')],
       hcpcs_desc: cells[list_position(names, 'hcpcs_desc')],
       hcpcs_drug_ind: cells[list_position(names, 'hcpcs_drug_ind')],
       place_of_srvc: cells[list_position(names, 'place_of_srvc')],
       tot_benes: cells[list_position(names, 'tot_benes')],
       tot_srvcs: cells[list_position(names, 'tot_srvcs')],
       tot_bene_day_srvcs: cells[list_position(names, 'tot_bene_day_srvcs')],
       avg_sbmtd_chrg: cells[list_position(names, 'avg_sbmtd_chrg')],
       avg_mdcr_alowd_amt: cells[list_position(names, 'avg_mdcr_alowd_amt')],
       avg_mdcr_pymt_amt: cells[list_position(names, 'avg_mdcr_pymt_amt')],
       avg_mdcr_stdzd_amt: cells[list_position(names, 'avg_mdcr_stdzd_amt')],
       source_year, source_file, source_vintage, delivery_id
FROM records
