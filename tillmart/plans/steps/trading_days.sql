SELECT date FROM dim_date
