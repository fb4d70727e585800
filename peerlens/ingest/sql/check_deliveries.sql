-- uses: split_lines
WITH headers AS (
    SELECT delivery_id, width: len(fields), usable: coalesce(list_bool_and([
        len([field FOR field IN fields IF field = required]) = 1
        FOR required IN [
            'rndrng_npi', 'rndrng_prvdr_last_org_name', 'rndrng_prvdr_first_name', 'rndrng_prvdr_mi',
            'rndrng_prvdr_crdntls', 'rndrng_prvdr_ent_cd', 'rndrng_prvdr_st1', 'rndrng_prvdr_st2',
            'rndrng_prvdr_city', 'rndrng_prvdr_state_abrvtn', 'rndrng_prvdr_state_fips', 'rndrng_prvdr_zip5',
            'rndrng_prvdr_ruca', 'rndrng_prvdr_ruca_desc', 'rndrng_prvdr_cntry', 'rndrng_prvdr_type',
            'rndrng_prvdr_mdcr_prtcptg_ind', 'hcpcs_cd', 'hcpcs_desc', 'hcpcs_drug_ind', 'place_of_srvc',
            'tot_benes', 'tot_srvcs', 'tot_bene_day_srvcs', 'avg_sbmtd_chrg', 'avg_mdcr_alowd_amt',
            'avg_mdcr_pymt_amt', 'avg_mdcr_stdzd_amt'
        ]
    ]), false)
    FROM split_lines
    WHERE line_no IS NULL
),
faults AS (
    SELECT delivery_id, usable,
           lines: count(line_no),
           bad: coalesce(list(line_no) FILTER (line_no IS NOT NULL AND len(fields) IS DISTINCT FROM width), [])
    FROM headers JOIN split_lines USING (delivery_id)
    GROUP BY delivery_id, usable
)
SELECT delivery_id,
       source_file: string_split(file_path, '/')[-1],
       status: CASE WHEN header_line IS NULL THEN 'no_header' WHEN NOT usable THEN 'bad_header'
                    WHEN len(bad) > 0 THEN 'bad_lines' ELSE 'ok' END,
       data_lines: lines,
       bad_lines: if(usable, len(bad), NULL),
       first_bad_line_no: if(usable, list_min(bad), NULL)
FROM deliveries JOIN faults USING (delivery_id)
