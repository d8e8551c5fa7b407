-- The quantities of the stock keys that pass the history gate.
-- uses: lot_quantities
SELECT * FROM lot_quantities WHERE passes_gate
