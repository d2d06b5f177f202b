SELECT sample_id, place, neighbour_id, distance FROM blind_neighbours WHERE place <= 10
