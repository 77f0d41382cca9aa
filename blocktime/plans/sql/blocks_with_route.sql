-- The set positions and the total width of the one-hot blocks of airline, airports and route.
[airline_slot, airline_size + origin_slot, airline_size + origin_size + dest_slot,
 airline_size + origin_size + dest_size + route_slot] AS ones,
airline_size + origin_size + dest_size + route_size AS width
