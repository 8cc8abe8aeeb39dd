SELECT file_name, dataset, header_ok, len(body) AS record_count,
       len([record FOR record IN body IF len(record) < width]) AS short_records,
       len([record FOR record IN body IF len(record) > width]) AS long_records, len(accepted) AS accepted_records
FROM delivered_records
