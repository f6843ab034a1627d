{{ranking_job}}
