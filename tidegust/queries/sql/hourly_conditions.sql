SELECT series_id, bin_start,
       max(avg_value) FILTER (measure = 'watertemp') AS watertemp,
       max(avg_value) FILTER (measure = 'temp') AS "temp",
       max(avg_value) FILTER (measure = 'wind') AS wind,
       max(avg_value) FILTER (measure = 'rain') AS rain,
       max(avg_value) FILTER (measure = 'waterlight') AS waterlight,
       max(avg_value) FILTER (measure = 'watertemprt') AS watertemprt,
       max(avg_value) FILTER (measure = 'tds') AS tds,
       max(avg_value) FILTER (measure = 'salinity') AS salinity,
       max(avg_value) FILTER (measure = 'ec') AS ec
FROM hours
WHERE span = 0
GROUP BY series_id, bin_start
