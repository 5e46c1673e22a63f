SELECT * FROM reply_coverage
