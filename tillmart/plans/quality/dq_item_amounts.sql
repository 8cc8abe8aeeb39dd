SELECT $figure(null_price), $figure(negative_price), $figure(negative_freight) FROM dq_report
