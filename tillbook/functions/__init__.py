"""Column expressions for codes, money, periods, validation rules, fees and text formatting."""
