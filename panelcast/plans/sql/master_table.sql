-- uses: state_totals
SELECT * EXCLUDE (n_reports) FROM state_totals
