SELECT max(day) AS run_date FROM downloads
