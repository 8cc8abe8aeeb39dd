SELECT $figure(null_review_score) FROM dq_report
