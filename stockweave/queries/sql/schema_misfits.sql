SELECT * FROM misfit_cells
