-- uses: state_totals
SELECT * FROM state_totals
