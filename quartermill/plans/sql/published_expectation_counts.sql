-- uses: expectation_report
SELECT * FROM expectation_report
