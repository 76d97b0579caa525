($enrich_dataset_job)
UNION ALL
($replace_result_table)
