SELECT * EXCLUDE (in_california, in_texas, elsewhere) FROM {{vehicle_wordings}}
