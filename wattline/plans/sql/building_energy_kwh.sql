SELECT *, energy_kwh / square_meters AS kwh_per_sqm FROM building_energy
