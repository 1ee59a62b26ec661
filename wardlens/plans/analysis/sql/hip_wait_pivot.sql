-- uses: provincial_wait_series
SELECT
    province,
    avg(p50_wait_days) FILTER (data_year = 2008) AS wait_2008,
    avg(p50_wait_days) FILTER (data_year = 2009) AS wait_2009,
    avg(p50_wait_days) FILTER (data_year = 2010) AS wait_2010,
    avg(p50_wait_days) FILTER (data_year = 2011) AS wait_2011,
    avg(p50_wait_days) FILTER (data_year = 2012) AS wait_2012,
    avg(p50_wait_days) FILTER (data_year = 2013) AS wait_2013,
    avg(p50_wait_days) FILTER (data_year = 2014) AS wait_2014,
    avg(p50_wait_days) FILTER (data_year = 2015) AS wait_2015,
    avg(p50_wait_days) FILTER (data_year = 2016) AS wait_2016,
    avg(p50_wait_days) FILTER (data_year = 2017) AS wait_2017,
    avg(p50_wait_days) FILTER (data_year = 2018) AS wait_2018,
    avg(p50_wait_days) FILTER (data_year = 2019) AS wait_2019,
    avg(p50_wait_days) FILTER (data_year = 2020) AS wait_2020,
    avg(p50_wait_days) FILTER (data_year = 2021) AS wait_2021,
    avg(p50_wait_days) FILTER (data_year = 2022) AS wait_2022,
    avg(p50_wait_days) FILTER (data_year = 2023) AS wait_2023,
    avg(p50_wait_days) FILTER (data_year = 2024) AS wait_2024
FROM provincial_wait_series
WHERE indicator = 'Hip Replacement' AND data_year BETWEEN 2008 AND 2024
GROUP BY province
